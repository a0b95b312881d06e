"""Detect personally identifiable information (PII) and credentials in text with a single regular expression."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
)

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Barbara Camille Carmen Catherine Charlotte Claudia Elizabeth Emily Emma Fatima Isabel "
    "Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nathalie Olivia "
    "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Ahmed Alejandro Andrew Antonio Carlos Charles Christopher Daniel David François George Jacques "
    "James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Philippe Pierre "
    "Rahul Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία",
    ("greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Honorifics. A capitalised word that follows one is treated as a name.
_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\.?|Miss|Herr|Frau|Monsieur|Madame|Señor|Señora"
# API key prefixes of well-known services, and labels that commonly precede other secrets.
KEY_PREFIXES = r"AKIA|ASIA|gh[pousr]_|sk-|[sr]k_live_|xox[abp]-"
_SECRET_LABELS = (
    r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key|secret[_-]?key)"
)

# Letters and digits of the Latin, Greek and Cyrillic scripts.
_WORD_CHARS = r"a-zA-Z0-9\u00C0-\u024F\u0370-\u04FF"
_WORD_END = rf"(?![{_WORD_CHARS}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_QUOTE = "[\"']"

# Order matters: if two patterns match at the same position, the first takes precedence.
PATTERNS = {
    "email": rf"(?<![._%+-])[{_WORD_CHARS}._%+-]++@(?:[{_WORD_CHARS}-]++\.){{1,8}}[{_WORD_CHARS}]{{2,}}",
    "secret": rf"(?:{KEY_PREFIXES})[A-Za-z0-9_-]{{16,}}"
    rf"|(?<=[=:\"']|[=:] )(?<={_SECRET_LABELS}{_QUOTE}? {{0,3}}[=:] ?{_QUOTE}?)"
    r"(?:(?<!: )|(?=[!-~]{0,40}\d))[!-~&&[^\"'&,;<>]]{5,}[A-Za-z0-9=!#$%*+/_-]",
    "iban": rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}})(?: ?\d{{4}}){{2}}(?: ?[A-Z0-9]{{4}}){{0,4}}(?: ?\d{{1,3}})?{_WORD_END}",
    "card": rf"(?<!\d\.)(?:\d{{4}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_WORD_END}",
    "ssn": rf"\d{{3}}-\d\d-\d{{4}}{_WORD_END}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d){_WORD_END}",
    "phone": r"(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14})"
    + _WORD_END,
    "given_name": rf"(?=\p{{Lu}})(?:{_GIVEN_NAME_PATTERN}){_WORD_END}",
    "name": r"(?=\p{Lu})(?<=\p{Ll} |[rsfea]\. )"
    rf"(?<=(?<![{_WORD_CHARS}])(?:{_GIVEN_NAME_PATTERN}|(?:{_TITLES})(?: \p{{Lu}}\p{{Ll}}{{1,12}})?) )"
    rf"(?!(?:{_TITLES}) )(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++){{0,2}}{_WORD_END}",
}
# Prefilter: most positions in prose are mid-word or start a lowercase word that cannot begin an entity.
_CANDIDATE_START = rf"(?<![{_WORD_CHARS}])(?!(?<![=:\"']|[=:] )[a-z]++[,.]?\s)"
ENTITY_PATTERN = (
    _CANDIDATE_START
    + "(?:"
    + "|".join(f"({pattern})" for pattern in PATTERNS.values())
    + ")"
)


def extract_mentions(text: Column) -> Column:
    """Return the entities in the text as an array of (``kind``, ``value``) structs, in order of appearance."""
    # In a single pass, replace each match with its capture groups (exactly one is non-empty),
    # wrapped in a unique delimiter that does not occur in the text.
    delimiter = f"\uffff{uuid4().hex}"
    separator = "\ufffe"
    groups = separator.join(f"${number}" for number in range(1, len(PATTERNS) + 1))
    parts = split(
        regexp_replace(text, ENTITY_PATTERN, delimiter + groups + delimiter), delimiter
    )

    def parse_mention(record: Column) -> Column:
        kind = lit(list(PATTERNS))[length(regexp_extract(record, f"^{separator}*", 0))]
        return struct(kind.alias("kind"), btrim(record, lit(separator)).alias("value"))

    return transform(F.filter(parts, lambda _, index: index % 2 == 1), parse_mention)


def split_on_entities(text: Column) -> Column:
    """Split the text into the segments before, between and after its entities."""
    return split(text, ENTITY_PATTERN)
