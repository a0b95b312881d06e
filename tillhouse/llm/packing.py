"""Harmonic packing of documents into training sequences. See Lee and Lee, "A Simple On-Line Bin-Packing Algorithm".

A piece longer than ``capacity / (j + 1)`` and at most ``capacity / j`` belongs to size class ``j``, and a sequence
of that class holds exactly ``j`` pieces. A piece's placement does not depend on the lengths of other pieces, so
pieces are hash-partitioned into shards (the ``lane`` column) that are packed independently.
"""

import math
import os
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    rpad,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    binary_from_offsets,
    slice_batches,
    lengths_to_offsets,
    run_lengths,
    run_starts,
)
from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.storage.scratch import materialize

CAPACITY = 2048
PIECES_PER_SHARD = 16_384
ID_BYTES = 4
_SLICE_BYTES = 4 << 20
_PIECE_KEY = ["doc_id", "start"]
# Copies of a piece are assigned to shards in bundles of at most this size.
_BUNDLE_COPIES = 16


def split_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    end_id: int,
    capacity: int = CAPACITY,
    slack: float = 0.02,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only that id. Each token
    belongs to exactly one piece. If a piece's slot would need more padding than ``slack`` times the document's token
    count, the piece is split to fill the next smaller slot exactly, which bounds padding by that fraction. With
    ``slack=1``, documents are split only at ``capacity``. Duplicate rows are split separately; rows with a null id
    are dropped. The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_texts(documents).mapInArrow(
        partial(_tokenize_and_split, definition, end_id, capacity, slack), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, lane_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous, zero-based ``offset``. Other columns are preserved.

    Within a shard, leftover pieces too few to fill a sequence of their size class are packed with those of other
    classes. Pieces of a duplicated document are distinguished by a zero-based ``copy`` and go to different sequences
    where their class allows. Heavily duplicated pieces are spread across shards. The layout does not depend on
    input partitioning.
    """
    pieces = materialize(
        pieces.drop("lane", "draw", "bundle", "sequence_id", "offset", "copy")
    )
    n_shards = max(1, math.ceil(pieces.count() / lane_pieces))
    sharded = _assign_bundles(pieces).withColumn(
        "draw", xxhash64(*_PIECE_KEY, "bundle")
    )
    sharded = sharded.withColumn("lane", pmod("draw", lit(n_shards)))

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, n_shards)

    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long, copy long"
    return sharded.groupBy("lane").applyInArrow(pack, schema)


def build_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` in offset order, and ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_tokens = col("n_tokens")
    padded_length = when(n_tokens.bitwiseAND(n_tokens - 1) == 0, n_tokens).otherwise(
        capacity
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    pieces = transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id", "n_tokens", pieces.alias("pieces"), padded_ids.alias("ids")
    )


def piece_lengths(n_tokens: int, capacity: int, slack: float) -> list[int]:
    """Return the lengths of the pieces a document is split into, in order."""
    n_full, remaining = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remaining:
        per_sequence = capacity // remaining
        within_slack = capacity // per_sequence - remaining <= slack * n_tokens
        lengths.append(remaining if within_slack else capacity // (per_sequence + 1))
        remaining -= lengths[-1]
    return lengths


def _tokenize_and_split(
    definition: Broadcast,
    end_id: int,
    capacity: int,
    slack: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        encoder = encoder or TextEncoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids, doc_tokens = (
            np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
            np.diff(offsets) + 1,
        )
        lengths_by_doc = [
            piece_lengths(n_tokens, capacity, slack) for n_tokens in doc_tokens.tolist()
        ]
        row_indices = np.repeat(
            np.arange(len(lengths_by_doc)), [len(lengths) for lengths in lengths_by_doc]
        )
        lengths = np.concatenate(lengths_by_doc)
        piece_offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": piece_offsets[:-1]
                - lengths_to_offsets(doc_tokens)[row_indices],
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": binary_from_offsets(ids, piece_offsets),
            }
        )


def _assign_bundles(pieces: DataFrame) -> DataFrame:
    """Add a ``bundle`` index to salt hot keys. Only pieces that need more than one bundle are sorted."""
    counts = pieces.groupBy(*_PIECE_KEY).agg(count("*").alias("n_copies"))
    hot_keys = materialize(counts.filter(col("n_copies") > _BUNDLE_COPIES))
    default_bundle = lit(0).cast("long").alias("bundle")
    if hot_keys.isEmpty():
        return pieces.select("*", default_bundle)
    rows = pieces.select(*_PIECE_KEY, struct("*").alias("row"))
    numbered = with_row_numbers(
        skew_join(rows, hot_keys, _PIECE_KEY),
        [*map(col, _PIECE_KEY), col("row").cast("string")],
    )
    # A piece's copies have consecutive row numbers, so row_no % n_copies takes each value exactly once.
    bundled = numbered.select(
        "row.*", expr(f"row_no % n_copies DIV {_BUNDLE_COPIES}").alias("bundle")
    )
    return (
        skew_join(rows, hot_keys, _PIECE_KEY, "left_anti")
        .select("row.*", default_bundle)
        .union(bundled)
    )


def _pack_shard(shard: pa.Table, capacity: int, n_shards: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("draw", "doc_id", "start", "length")]
    )
    lengths = shard["length"].to_numpy()
    if not 0 < lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    size_classes = capacity // lengths
    copy_numbers = shard["bundle"].to_numpy() * _BUNDLE_COPIES + _positions_in_runs(
        shard["draw"].to_numpy()
    )
    order = np.lexsort((copy_numbers, size_classes))

    bin_ids = np.empty(len(shard), np.int64)
    n_sequences = 0
    leftovers = []
    for indices in np.split(order, run_starts(size_classes[order])[1:]):
        per_sequence = size_classes[indices[0]]
        n_packed = len(indices) - len(indices) % per_sequence
        bin_ids[indices[:n_packed]] = n_sequences + np.arange(n_packed) // per_sequence
        n_sequences += n_packed // per_sequence
        leftovers.extend(indices[n_packed:])
    bin_ids[leftovers] = n_sequences + _first_fit(lengths[leftovers].tolist(), capacity)

    order = np.argsort(bin_ids, kind="stable")
    bin_ids = bin_ids[order]
    shard_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = (
        shard_offsets
        - shard_offsets[np.arange(len(shard)) - _positions_in_runs(bin_ids)]
    )
    packed = shard.drop_columns(["bundle", "draw", "lane"]).take(order)
    sequence_ids = bin_ids * n_shards + shard["lane"][0].as_py()
    for name, values in {
        "sequence_id": sequence_ids,
        "offset": offsets,
        "copy": copy_numbers[order],
    }.items():
        packed = packed.append_column(name, pa.array(values))
    return packed


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(starts, run_lengths(starts, len(values)))


def _first_fit(lengths: list[int], capacity: int) -> np.ndarray:
    free_space, bin_ids = [capacity], []
    for length in lengths:
        bin_ids.append(
            next(
                bin_id
                for bin_id, available in enumerate(free_space)
                if available >= length
            )
        )
        free_space[bin_ids[-1]] -= length
        if free_space[-1] < capacity:
            free_space.append(capacity)
    return np.array(bin_ids, np.int64)
