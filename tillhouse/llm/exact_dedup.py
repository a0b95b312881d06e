"""Exact deduplication with Patricia tries.

Each scan task first combines its local duplicates into one row (a map-side combine), so even a heavily
skewed text is shuffled once per task. These rows are partitioned by length and content hash, and each
partition's trie selects the id to keep for each text. The hash is only used for partitioning: texts are
compared byte for byte.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    explode,
    length,
    monotonically_increasing_id,
    sha2,
    size,
    xxhash64,
)

from tillhouse.llm.arrays import slice_batches
from tillhouse.llm.corpus import settle, select_texts, text_or_empty
from tillhouse.llm.patricia import Node, PatriciaTrie
from tillhouse.llm.verdicts import filter_and_deduplicate

KeepPolicy = Literal["smallest", "largest"]
TRIE_BYTES = 64 << 20
_SLICE_BYTES = 1 << 20


def exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the group key ``text_sha256`` for each row.

    In each group of byte-identical texts, ``keep`` selects the smallest or largest id. Null and empty texts
    form one group. Duplicate rows each count towards ``group_size`` and get the same result; rows with a null
    id are dropped. A task's trie spills subtrees once it exceeds ``trie_bytes``, which does not affect the result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(col_name: str) -> Column:
        # Terminal nodes track the smallest id. Bitwise NOT reverses the order and is its own inverse.
        return col(col_name) if keep == "smallest" else bitwise_not(col_name)

    ranked_df = select_texts(documents).select(
        col("text").cast("binary"), apply_keep_order("doc_id").alias("rank")
    )
    combined_df = ranked_df.mapInArrow(
        partial(_combine_local_duplicates, trie_bytes),
        "text binary, owner long, ranks array<long>",
    )
    combined_df = settle(combined_df.withColumn("fold", monotonically_increasing_id()))

    partition_cols = [length("text").alias("length"), xxhash64("text").alias("hash")]
    groups_df = (
        combined_df.select(
            "text", "owner", "fold", size("ranks").alias("copies"), *partition_cols
        )
        .repartition("length", "hash")
        .sortWithinPartitions("length", "hash")
        .mapInArrow(
            partial(_merge_duplicate_groups, trie_bytes),
            "folds array<long>, owner long, copies long, digest string",
        )
        .select(explode("folds").alias("fold"), "owner", "copies", "digest")
    )
    members_df = (
        combined_df.select("fold", "ranks")
        .join(groups_df, "fold")
        .withColumn("rank", explode("ranks"))
    )
    return members_df.select(
        apply_keep_order("rank").alias("doc_id"),
        apply_keep_order("owner").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("rank") == col("owner")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Keep one document per distinct text, with all its columns. Texts that share an id are evaluated separately."""
    decisions_df = exact_duplicates(documents, keep).withColumn(
        "digest", xxhash64("text_sha256")
    )
    return filter_and_deduplicate(
        documents, xxhash64(sha2(text_or_empty(), 256)), decisions_df
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        yield from zip(*batch.to_pydict().values(), strict=True)


def _combine_local_duplicates(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within a task. A text that recurs after a spill gets another row, merged after the shuffle."""
    trie = PatriciaTrie()
    for text, rank in _iter_rows(batches):
        if trie.n_bytes > trie_bytes:
            yield from map(_partial_groups_to_batch, trie.spill(trie_bytes // 2))
        trie.insert(text, rank, rank)
    yield from map(_partial_groups_to_batch, trie.spill())


def _merge_duplicate_groups(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial groups that have the same text.

    Input is sorted by length and hash, so when that key changes, all existing terminals are final and safe to spill.
    """
    trie, previous_key = PatriciaTrie(), None
    for text, min_rank, partial_group_id, count, *partition_key in _iter_rows(batches):
        if trie.n_bytes > trie_bytes and partition_key != previous_key:
            yield from map(_merged_groups_to_batch, trie.spill(trie_bytes // 2))
        trie.insert(text, min_rank, partial_group_id, count)
        previous_key = partition_key
    yield from map(_merged_groups_to_batch, trie.spill())


def _partial_groups_to_batch(terminals: list[Node]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "text": [node.text for node in terminals],
            "owner": [node.owner for node in terminals],
            "ranks": [node.members for node in terminals],
        }
    )


def _merged_groups_to_batch(terminals: list[Node]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "folds": [node.members for node in terminals],
            "owner": [node.owner for node in terminals],
            "copies": [node.copies for node in terminals],
            "digest": [hashlib.sha256(node.text).hexdigest() for node in terminals],
        }
    )
