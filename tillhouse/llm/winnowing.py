"""Document fingerprinting by winnowing, as column expressions. See Schleimer, Wilkerson and Aiken (2003).

Each k-gram of words is hashed with a Karp-Rabin rolling hash. The minimum of every ``window`` consecutive hashes
is selected (the rightmost on a tie) and stored with its position. Two texts that share ``window + k - 1`` consecutive
words are therefore guaranteed to share a selected hash, and a match of fewer than ``k`` words is never reported.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline_outer,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from tillhouse.llm.corpus import let, select_texts
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

K = 5
WINDOW = 8
BASE = 131
MODULUS = 2**48 - 59
# Thai, Lao, kana and ideographs are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u9FFF"
_WORD_PATTERN = rf"[a-z0-9]++(?![^\x00-\x7F])|[{_UNSPACED_SCRIPT_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+"
# Number of 32-bit word hashes a long can accumulate without overflow: before the first modulo, and after each one.
_UNREDUCED_WORDS, _WORDS_PER_REDUCTION = 5, 2


def winnow(text: Column, k: int = K, window: int = WINDOW) -> Column:
    """Return the selected hashes as (``position``, ``hash``) structs, ordered by zero-based word position.

    Words are runs of letters and digits; case, whitespace and punctuation are ignored. A text with fewer than ``k``
    words is treated as a single k-gram, and one with fewer than ``window`` k-grams as a single window. A text that
    is null or has no words has an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be at least 1")
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    word_hashes = transform(words, lambda word: F.hash(word).cast("long"))
    return let(
        let(word_hashes, lambda hashes: _kgram_hashes(hashes, k)),
        lambda kgrams: _window_minima(kgrams, window),
    )


def fingerprint_documents(
    documents: DataFrame, k: int = K, window: int = WINDOW
) -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` for each row with an id. Requires no shuffle."""
    return select_texts(documents).select(
        "doc_id", winnow(col("text"), k, window).alias("fingerprint")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    left_hashes = left["hash"]
    right_hashes = right["hash"]
    n_shared = size(array_intersect(left_hashes, right_hashes))
    n_union = size(array_union(left_hashes, right_hashes))
    return coalesce(try_divide(n_shared, n_union), lit(1.0))


def find_earlier_matches(fingerprints: DataFrame) -> DataFrame:
    """Return matches with earlier documents as ``doc_id``, ``position``, ``first_id`` and ``first_position``.

    Each hash is matched only to its first occurrence, so a passage in many documents causes no pairwise explosion.
    """
    hashes = fingerprints.select("doc_id", inline_outer("fingerprint")).filter(
        col("hash").isNotNull()
    )
    hashes = materialize(hashes)
    first_occurrence = F.min(
        struct(col("doc_id").alias("first_id"), col("position").alias("first_position"))
    )
    hash_stats = hashes.groupBy("hash").agg(
        first_occurrence.alias("first"), F.max("doc_id").alias("last_id")
    )
    shared_hashes = hash_stats.filter(col("first.first_id") < col("last_id")).select(
        "hash", "first.*"
    )
    return (
        skew_join(hashes, shared_hashes, ["hash"])
        .filter(col("first_id") < col("doc_id"))
        .drop("hash")
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format the fingerprint as space-separated ``position:hash`` pairs, with the hash in hexadecimal."""
    pairs = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(pairs, " ")


def _kgram_hashes(word_hashes: Column, k: int) -> Column:
    """Return the rolling hash of each k-gram, in reverse position order."""

    def update_hash(acc: Column, word_hash: Column) -> Column:
        return pmod(acc * BASE + word_hash, lit(MODULUS))

    def hash_at(position: Column) -> Column:
        def extend_hash(acc: Column, offset: int) -> Column:
            if (
                offset >= _UNREDUCED_WORDS
                and (offset - _UNREDUCED_WORDS) % _WORDS_PER_REDUCTION == 0
            ):
                acc = acc % MODULUS
            return acc * BASE + word_hashes[position + offset]

        return pmod(
            reduce(extend_hash, range(1, k), word_hashes[position]), lit(MODULUS)
        )

    n_words = size(word_hashes)
    full_text_hash = F.slice(
        array(aggregate(word_hashes, lit(0).cast("long"), update_hash)), 1, n_words
    )
    return when(
        n_words >= k, transform(sequence(n_words - k, lit(0), lit(-1)), hash_at)
    ).otherwise(full_text_hash)


def _window_minima(reversed_hashes: Column, window: int) -> Column:
    """Select each window's minimum hash. The input is reversed, so ties resolve to the rightmost in the text."""
    n_kgrams = size(reversed_hashes)

    def argmin(start: Column) -> Column:
        hashes = F.slice(reversed_hashes, start, window)
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    indices = array_distinct(
        transform(sequence(greatest(n_kgrams - window + 1, lit(1)), lit(1)), argmin)
    )
    return transform(
        F.filter(indices, lambda index: index.isNotNull()),
        lambda index: struct(
            (n_kgrams - index).alias("position"),
            reversed_hashes[index - 1].alias("hash"),
        ),
    )
