"""SimHash near-duplicate detection. See Charikar, "Similarity Estimation Techniques from Rounding Algorithms"."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.corpus import select_texts, text_or_empty
from tillhouse.llm.pivots import link_similar_fingerprints
from tillhouse.llm.verdicts import filter_and_deduplicate
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SLICE_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint`` of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted.
    A text with too few words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return _replace_text_with_fingerprint(select_texts(documents), shingle_words)


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Fingerprints are linked if they differ in at most ``max_distance`` bits, with no false negatives. Null, empty
    and blank texts share fingerprint zero. Duplicate rows each produce a result; rows with a null id are dropped.
    Only distinct fingerprints are searched, so the cost of exact duplicates is linear in their row count.
    """
    return _with_component_ids(
        compute_fingerprints(documents, shingle_words), col("doc_id"), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Texts that share an id are evaluated separately, and the text hash breaks ties within a component.
    """
    digest = xxhash64(text_or_empty())
    sort_key = struct("doc_id", "digest")
    fingerprints = _replace_text_with_fingerprint(
        select_texts(documents).withColumn("digest", digest), shingle_words
    )
    decisions = _with_component_ids(fingerprints, sort_key, max_distance).withColumn(
        "kept", sort_key == col("component_id")
    )
    return filter_and_deduplicate(documents, digest, decisions)


def _with_component_ids(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``sort_key`` in each row's connected component."""
    fingerprints = materialize(fingerprints)
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first_id"))
    )
    roots = find_connected_components(
        link_similar_fingerprints(vertices, max_distance), "one", "other"
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    component_ids = (
        members.join(vertices, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    components = vertices.join(
        skew_join(members, component_ids, ["root"]), "fingerprint", "left"
    )
    return skew_join(fingerprints, components, ["fingerprint"]).select(
        *fingerprints.columns,
        coalesce("component_id", "first_id").alias("component_id"),
    )


def _replace_text_with_fingerprint(df: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""
    schema = f"{df.drop('text').schema.toDDL()}, fingerprint long"
    encoded = df.withColumn("text", col("text").cast("binary"))
    return encoded.mapInArrow(partial(_fingerprint_batches, shingle_words), schema)


def _fingerprint_batches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        bits = np.array(
            [
                _compute_simhash_bits(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(np.packbits(bits).view(np.int64))
        )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hash_batch)
    return 2 * bit_counts > n_shingles
