"""Partition a corpus so that identical substrings land in the same shard, without shuffling every window.

A window's anchor (minimizer) is the minimum hash of its shorter substrings, so identical windows have the same
anchor. See Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison" (2004).
A window whose anchor occurs in no other document cannot be a duplicate and is pruned before the shuffle. The rest
are partitioned by their anchor's ``route``, the minimum label of the text regions containing it. Adjacent windows
of duplicated text therefore share a route and are shuffled as one passage. Hashes are only used for routing:
a collision adds work but does not change the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from tillhouse.llm import arrays
from tillhouse.llm.corpus import choose_group_count

BLOCK_BYTES = 1 << 20
_ANCHORS_PER_BUCKET = 1 << 20
_MAX_BUCKETS = 1 << 31
_REGION_BYTES = 1 << 12
# Windows hashed per chunk, sized to fit in the CPU cache. A passage has at most twice this many windows.
_STRIDE = 1 << 15
_LOW_32_MASK = 0xFFFFFFFF
_ENTRY_SCHEMA = "block long, bucket long, entries binary"
_PASSAGE_SCHEMA = "route long, doc_id long, digest long, start long, data binary"


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. Each anchor packs a bucket id and a 32-bit tag."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


def find_candidate_passages(
    documents: DataFrame, window: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return passages of ``data`` that may share a window with another document, with their ``start`` and ``route``.

    Every window that occurs in two documents is covered by a passage from each, and both have the same route.
    Anchors are deduplicated within each block of documents before they are emitted.
    """
    spark = documents.sparkSession
    n_bytes = documents.agg(F.sum(length("data"))).first()[0] or 0
    n_anchors = 2 * n_bytes / (window - _anchor_length(window) + 2)
    find_runs = partial(
        _find_anchor_runs,
        window,
        _anchor_length(window),
        choose_group_count(spark, n_anchors, _ANCHORS_PER_BUCKET),
    )

    def emit_entries(block: pa.Table) -> pa.Table:
        block = _sort_block(block)
        return _anchor_entries(block, find_runs(block))

    def emit_passages(block: pa.Table, shared_entries: pa.Table) -> pa.Table:
        return _extract_passages(block, find_runs(block), shared_entries, window)

    block_id = pmod(
        xxhash64("doc_id"), lit(choose_group_count(spark, n_bytes, block_bytes))
    )
    blocks = (
        documents.filter(length("data") >= window)
        .withColumn("block", block_id)
        .repartition("block")
    )
    entries = blocks.groupBy("block").applyInArrow(emit_entries, _ENTRY_SCHEMA)
    shared_entries = entries.groupBy("bucket").applyInArrow(
        _filter_shared_entries, _ENTRY_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(shared_entries.groupBy("block"))
        .applyInArrow(emit_passages, _PASSAGE_SCHEMA)
    )


def split_by_anchor(passages: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Split passages by anchors of ``anchor_length`` bytes, using each anchor as the new ``route``.

    Each input window appears exactly once. Identical windows still share a route, while a longer anchor separates
    windows that only have a short substring in common.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "data", BLOCK_BYTES):
            anchors, rows, starts, n_windows = _find_anchor_runs(
                window, anchor_length, _MAX_BUCKETS, pa.table(batch)
            )
            data, offsets = arrays.flatten_bytes(batch["data"])
            yield pa.record_batch(
                {
                    "route": anchors.astype(np.int64),
                    "doc_id": batch["doc_id"].take(rows),
                    "digest": batch["digest"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + starts,
                    "data": arrays.gather_byte_ranges(
                        data, offsets[rows] + starts, n_windows + window - 1
                    ),
                }
            )

    return passages.mapInArrow(split_batches, _PASSAGE_SCHEMA)


def _anchor_length(window: int) -> int:
    return max(1, window // 2 - 1)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block so that a retried task emits the same routes regardless of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("digest", "ascending")])


def _find_anchor_runs(
    window: int, anchor_length: int, n_buckets: int, block: pa.Table
) -> _AnchorRuns:
    data, offsets = arrays.flatten_bytes(block["data"])
    in_bounds = np.ones(len(data), bool)
    in_bounds[
        arrays.concat_ranges(offsets[1:] - window + 1, np.full(len(block), window - 1))
    ] = False
    chunk_runs = []
    for chunk_start in range(0, len(data) - window + 1, _STRIDE):
        min_hashes = _window_min_hashes(
            data[chunk_start : chunk_start + _STRIDE + window - 1],
            window,
            anchor_length,
        )
        starts = arrays.run_starts(
            min_hashes, in_bounds[chunk_start : chunk_start + len(min_hashes)]
        )
        valid = in_bounds[chunk_start + starts]
        chunk_runs.append(
            (
                min_hashes[starts[valid]],
                chunk_start + starts[valid],
                arrays.run_lengths(starts, len(min_hashes))[valid],
            )
        )
    min_hashes, starts, n_windows = map(np.concatenate, zip(*chunk_runs, strict=True))
    hashes = arrays.mix64(min_hashes)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return _AnchorRuns(
        (hashes >> 32) % n_buckets << 32 | hashes & _LOW_32_MASK,
        rows,
        starts - offsets[rows],
        n_windows,
    )


def _window_min_hashes(data: np.ndarray, window: int, anchor_length: int) -> np.ndarray:
    n_substrings = len(data) - anchor_length + 1
    per_window = window - anchor_length + 1
    word_offsets = [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]
    first_factor, *factors = arrays.random_odd_uint64(len(word_offsets) + 1)
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    # For substrings shorter than eight bytes, the shift discards the extra bytes of each 64-bit word.
    words = words * (first_factor << np.uint64(8 * max(8 - anchor_length, 0)))
    words ^= words >> 32
    min_hashes = sum(
        words[offset : offset + n_substrings] * factor
        for offset, factor in zip(word_offsets, factors, strict=True)
    )
    span = 1
    while span < per_window:
        step = min(span, per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _anchor_entries(block: pa.Table, runs: _AnchorRuns) -> pa.Table:
    """Pack one entry per anchor: a 32-bit tag, a 31-bit route, and a flag set if it occurs in multiple block rows."""
    regions = (runs.starts // _REGION_BYTES).astype(np.uint64)
    labels = (
        arrays.mix64(
            arrays.mix64(block["doc_id"].to_numpy().view(np.uint64))[runs.rows]
            + regions
        )
        >> 33
    )
    order = np.argsort(runs.anchors)
    anchors = runs.anchors[order]
    rows = runs.rows[order]
    group_starts = arrays.run_starts(anchors)
    in_multiple_rows = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
        rows, group_starts
    )
    entries = (
        anchors[group_starts] << 32
        | np.minimum.reduceat(labels[order], group_starts) << 1
        | in_multiple_rows
    )
    buckets = (anchors[group_starts] >> 32).astype(np.int64)
    bucket_starts = arrays.run_starts(buckets)
    packed = arrays.binary_from_offsets(entries, np.append(bucket_starts, len(entries)))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "entries": packed,
        }
    )


def _unpack_entries(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(table["entries"])
    return data.view(np.uint64), offsets // 8


def _filter_shared_entries(bucket: pa.Table) -> pa.Table:
    """Keep entries whose anchor occurs in multiple documents, and assign each its anchor's minimum route."""
    entries, offsets = _unpack_entries(bucket)
    order = np.argsort(entries)
    group_starts = arrays.run_starts(entries[order] >> 32)
    n_blocks = arrays.run_lengths(group_starts, len(entries))
    resolved = np.empty_like(entries)
    resolved[order] = np.repeat(entries[order[group_starts]] | (n_blocks > 1), n_blocks)
    is_shared = (resolved & 1).astype(bool)
    packed = arrays.binary_from_offsets(
        resolved[is_shared], arrays.lengths_to_offsets(is_shared)[offsets]
    )
    return pa.table(
        {"block": bucket["block"], "bucket": bucket["bucket"], "entries": packed}
    )


def _extract_passages(
    block: pa.Table, runs: _AnchorRuns, shared_entries: pa.Table, window: int
) -> pa.Table:
    shared_entries = shared_entries.sort_by("bucket")
    entries, entry_offsets = _unpack_entries(shared_entries)
    buckets = np.repeat(
        shared_entries["bucket"].to_numpy().astype(np.uint64), np.diff(entry_offsets)
    )
    # Append a sentinel that matches no window, so searchsorted results need no bounds check.
    anchors = np.append(buckets << 32 | entries >> 32, np.iinfo(np.uint64).max)
    positions = np.searchsorted(anchors, runs.anchors)
    matched = np.flatnonzero(anchors[positions] == runs.anchors)
    routes = (entries[positions[matched]] & _LOW_32_MASK).astype(np.int64)

    group_starts = arrays.run_starts(
        routes,
        matched - np.arange(len(matched)),
        runs.rows[matched],
        runs.starts[matched] // _STRIDE,
    )
    rows = runs.rows[matched[group_starts]]
    starts = runs.starts[matched[group_starts]]
    lengths = np.add.reduceat(runs.n_windows[matched], group_starts) + window - 1
    data, offsets = arrays.flatten_bytes(block["data"])
    return pa.table(
        {
            "route": routes[group_starts],
            "doc_id": block["doc_id"].take(rows),
            "digest": block["digest"].take(rows),
            "start": starts,
            "data": arrays.gather_byte_ranges(data, offsets[rows] + starts, lengths),
        }
    )
