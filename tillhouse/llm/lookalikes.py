"""Column expressions for keyed surrogates that preserve an entity's type, gender, script and format.

Mentions of an entity are normalized to one canonical value. A surrogate is generated for that value and then
formatted to match each mention.
"""

import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import let
from tillhouse.llm.entities import GIVEN_NAMES, KEY_PREFIXES

# After this many collisions, treat the format's value space as exhausted and generate longer surrogates.
SAME_FORMAT_ATTEMPTS = 4

# Each character is replaced from the first alphabet containing it: digits, then vowels and consonants by script.
_LOWERCASE_ALPHABETS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгдзклмнпрстфхчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχ",
)
_ALPHABETS = [
    "0123456789",
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
]
_HEX_ALPHABETS = ["0123456789", "abcdef", "ABCDEF"]
# Suffixes that indicate a name's gender.
_NAME_SUFFIXES = "ова|ева|ина|ская|ский|ов|ев|ин|ska|ski|ová|ος|ου|ης|ας|a|а|я"

# Capture groups for a normalized value: preserved prefix, body to replace, and preserved suffix.
_PART_PATTERNS = {
    "email": r"^()(.*)(\.[^.]+)$",
    "secret": rf"^((?:{KEY_PREFIXES})?)(.+)()$",
    "iban": r"^(....)(.*)()$",
    "card": r"^(.)(.*)(.)$",
    "ssn": r"^()(.*)()$",
    "phone": r"^(\+\d\d|)(.*)()$",
    "name": rf"^()(..+?)((?:{_NAME_SUFFIXES})?)$",
}
# Entity types whose mentions may contain arbitrary whitespace and punctuation.
_NUMERIC_KINDS = ("iban", "card", "ssn", "phone")
_SIGNIFICANT_CHAR = "[0-9A-Z+]"


def normalize_entity(kind: Column, value: Column) -> Column:
    """Strip punctuation from numbers, drop the North American country code from phones, and lowercase emails."""
    stripped = array_join(regexp_extract_all(value, lit(_SIGNIFICANT_CHAR), 0), "")
    return (
        when(kind == "phone", regexp_replace(stripped, r"^\+?1(?=\d{10}$)", ""))
        .when(kind.isin(*_NUMERIC_KINDS), stripped)
        .when(kind == "email", lower(value))
        .otherwise(value)
    )


def generate_surrogate(
    kind: Column, original: Column, key: str, attempt: int
) -> Column:
    """Generate a keyed candidate surrogate for a normalized value. ``attempt`` is zero-based."""

    def generate_from_seed(seed: Column) -> Column:
        extra_chars = max(0, attempt - SAME_FORMAT_ATTEMPTS + 1)
        prefix, body, suffix = (
            regexp_extract_all(original, _map_lookup(_PART_PATTERNS, kind), group)[0]
            for group in (1, 2, 3)
        )
        randomized = concat(
            prefix, _randomize_chars(_lengthen(body, extra_chars), kind, seed), suffix
        )
        return (
            when(
                kind == "given_name",
                _map_lookup(_build_name_derangement(key), original),
            )
            .when(
                kind == "ip",
                _randomize_ip_address(original, seed, any_width=extra_chars > 0),
            )
            .otherwise(let(randomized, lambda value: _with_check_digits(kind, value)))
        )

    # Hash with the key twice, as in an HMAC, so that a known (value, surrogate) pair does not reveal any others.
    inner_hash = sha2(concat_ws("\0", lit(key), kind, original, lit(attempt)), 256)
    return let(sha2(concat(lit(key), inner_hash), 256), generate_from_seed)


def format_surrogate(kind: Column, surrogate: Column, mention: Column) -> Column:
    """Apply the mention's punctuation, country code and case to the surrogate."""
    separators = split(mention, _SIGNIFICANT_CHAR)
    significant_chars = regexp_extract_all(mention, lit(_SIGNIFICANT_CHAR), 0)
    country_code = F.slice(
        significant_chars,
        1,
        size(significant_chars) - length(normalize_entity(kind, mention)),
    )
    formatted_parts = zip_with(
        separators,
        concat(country_code, split(surrogate, "")),
        lambda sep, char: concat_ws("", sep, char),
    )
    return (
        when(kind.isin(*_NUMERIC_KINDS), array_join(formatted_parts, ""))
        .when((kind == "email") & (mention == upper(mention)), upper(surrogate))
        .otherwise(surrogate)
    )


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _build_name_derangement(key: str) -> dict[str, str]:
    """Build a keyed one-to-one mapping from each given name to a different name of the same script and gender."""
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.split(),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return successors


def _seeded_index(seed: Column, position: Column, n_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _lengthen(body: Column, extra_chars: int) -> Column:
    """Repeat the first lowercase letter or digit, falling back to the last character."""
    return (
        regexp_replace(body, r"^(.*?)([\p{Ll}\d]|.$)", "$1" + "$2" * (extra_chars + 1))
        if extra_chars
        else body
    )


def _randomize_chars(body: Column, kind: Column, seed: Column) -> Column:
    is_hex = (kind == "secret") & body.rlike("^[0-9a-fA-F]+$")

    def randomize_body(alphabets: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            alphabet = coalesce(
                get(F.filter(alphabets, lambda chars: chars.contains(char)), 0), char
            )
            return let(
                alphabet,
                lambda chars: chars.substr(
                    _seeded_index(seed, position, length(chars)) + 1, lit(1)
                ),
            )

        return array_join(transform(split(body, ""), replace_char), "")

    return let(
        when(is_hex, lit(_HEX_ALPHABETS)).otherwise(lit(_ALPHABETS)), randomize_body
    )


def _randomize_ip_address(original: Column, seed: Column, any_width: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        width = lit(0) if any_width else length(octet)
        min_value = lit([0, 1, 10, 100])[width]
        n_values = lit([256, 9, 90, 155])[width]
        return (min_value + _seeded_index(seed, position, n_values)).cast("string")

    return array_join(transform(split(original, r"\."), randomize_octet), ".")


def _with_check_digits(kind: Column, value: Column) -> Column:
    """Recompute check digits: Luhn for card numbers and ISO 7064 for IBANs."""
    payload = left(value, length(value) - 1)
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    luhn_terms = transform(
        split(reverse(payload), "").cast("array<int>"),
        lambda digit, position: when(position % 2 == 0, doubled[digit]).otherwise(
            digit
        ),
    )
    luhn_digit = pmod(
        -aggregate(luhn_terms, lit(0), lambda acc, term: acc + term), lit(10)
    )

    country = left(value, lit(2))
    account = substr(value, lit(5))
    numbers = transform(
        split(concat(account, country, lit("00")), ""), lambda char: conv(char, 36, 10)
    )
    remainder = aggregate(
        numbers, lit(0), lambda acc, number: concat_ws("", acc, number).cast("int") % 97
    )
    return (
        when(kind == "card", concat(payload, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account),
        )
        .otherwise(value)
    )
