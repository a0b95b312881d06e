"""Remove substrings that already occur in an earlier document, using suffix arrays.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). Candidate passages are
sharded so that equal strings are co-located. Each shard is indexed by its Burrows-Wheeler transform,
whose intervals at the minimum length are the equivalence classes of identical windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    substr,
    when,
    xxhash64,
)

from tillhouse.llm import arrays
from tillhouse.llm.burrows_wheeler import prefix_classes
from tillhouse.llm.corpus import choose_group_count, settle, select_texts
from tillhouse.llm.passages import find_candidate_passages, split_by_anchor
from tillhouse.operators.joins import skew_join

MIN_LENGTH = 50
SHARD_BYTES = 1 << 20
# Small corpora use smaller shards for parallelism, but the target size for salting shrinks by at most this factor.
_MAX_UNDERSIZE_FACTOR = 16
# On each pass, the part of a window outside its anchor shrinks by this factor, down to one byte.
_NARROWING_FACTOR = 4
_SLICE_BYTES = 4 << 20
# The text digest distinguishes rows with duplicate ids.
_ROW_KEY = ["doc_id", "digest"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (start, stop) and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a ``min_length``-byte substring that also occurs in a
    document with a smaller id. Substrings are matched against the original input and never cross document
    boundaries; repeats within one document are kept. A span may end mid-character, so decode ``kept`` leniently.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against each
    other and each produce a result; rows with a null id are dropped. ``shard_bytes`` bounds per-task memory and
    does not affect the result.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = select_texts(documents).selectExpr(
        "doc_id", "xxhash64(text) AS digest", "binary(text) AS data"
    )
    spans = _find_duplicate_spans(
        settle(find_candidate_passages(texts, min_length)), min_length, shard_bytes
    )
    spans_per_row = spans.groupBy(*_ROW_KEY).agg(
        sort_array(collect_set(array("start", "stop"))).alias("spans")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return (
        texts.join(spans_per_row, _ROW_KEY, "left")
        .drop("digest")
        .mapInArrow(_remove_spans_from_batches, schema)
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, shard_bytes: int, depth: int = 1
) -> DataFrame:
    """Return possibly overlapping spans that cover all duplicate windows.

    A ``route`` key too large for one shard is salted across several. Each salted shard deduplicates locally and
    emits the first occurrence of every window. A common phrase yields many such windows, nearly all distinct, so
    they are repartitioned by a longer anchor and searched again. Only passages that no anchor can separate fall
    back to window-by-window comparison.
    """
    n_bytes = F.sum(length("data"))
    total_bytes = passages.agg(n_bytes).first()[0] or 0
    n_shards = choose_group_count(passages.sparkSession, total_bytes, shard_bytes)
    # If the remaining data fits in a shard, the extra parallelism is not worth another pass.
    target_bytes = (
        max(total_bytes / n_shards, shard_bytes / _MAX_UNDERSIZE_FACTOR)
        if depth == 1
        else shard_bytes
    )
    salt_counts = passages.groupBy("route").agg(
        ceil(n_bytes / target_bytes).alias("n_salts")
    )
    skewed_routes = settle(salt_counts.filter("n_salts > 1"))
    is_salted = col("n_salts").isNotNull()
    salted_shard_id = xxhash64(
        "route", pmod(xxhash64("doc_id", "start", "route"), "n_salts")
    )
    shard_id = when(is_salted, salted_shard_id).otherwise(
        pmod(xxhash64("route"), lit(n_shards))
    )
    shards = passages.join(skewed_routes, "route", "left").withColumns(
        {"salted": is_salted, "shard": shard_id}
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_duplicates_in_shard(shard, window)

    schema = "doc_id long, digest long, start long, stop long, unsettled binary"
    results = settle(
        shards.groupBy("salted", "shard").applyInArrow(search_shard, schema)
    )
    spans = results.filter(col("unsettled").isNull()).drop("unsettled")
    if skewed_routes.isEmpty():
        return spans

    pending = results.filter(col("unsettled").isNotNull()).select(
        *_ROW_KEY, "start", col("unsettled").alias("data")
    )
    if window // _NARROWING_FACTOR ** (depth - 1) <= 1:
        return spans.unionByName(_find_duplicate_windows(pending, window))
    non_anchor_bytes = max(window // _NARROWING_FACTOR**depth, 1)
    rerouted = settle(split_by_anchor(pending, window, window - non_anchor_bytes))
    return spans.unionByName(
        _find_duplicate_spans(rerouted, window, shard_bytes, depth + 1)
    )


def _find_duplicate_windows(passages: DataFrame, window: int) -> DataFrame:
    offsets = sequence(lit(0), length("data") - window)
    windows = passages.select("*", explode(offsets).alias("shift")).select(
        *_ROW_KEY,
        (col("start") + col("shift")).alias("start"),
        substr("data", col("shift") + 1, lit(window)).alias("window"),
    )
    min_doc_ids = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    duplicates = skew_join(windows, min_doc_ids, ["window"]).filter(
        col("doc_id") > col("first_id")
    )
    return duplicates.select(*_ROW_KEY, "start", (col("start") + window).alias("stop"))


def _find_duplicates_in_shard(shard: pa.Table, window: int) -> pa.Table:
    # Identical passages would fall into the same intervals, so only index the one from the earliest document.
    passage_codes, _ = arrays.factorize(shard["data"].combine_chunks())
    is_copy = _has_earlier_occurrence(passage_codes, shard["doc_id"].to_numpy())
    copies = shard.filter(is_copy)
    indexed = shard.filter(~is_copy)

    text, offsets = arrays.flatten_bytes(indexed["data"])
    n_windows = np.diff(offsets) - window + 1
    positions = arrays.concat_ranges(offsets[:-1], n_windows)
    rows = np.repeat(np.arange(len(indexed)), n_windows)
    is_duplicate = _has_earlier_occurrence(
        prefix_classes(text, window)[positions], indexed["doc_id"].to_numpy()[rows]
    )

    run_starts = arrays.run_starts(is_duplicate, rows)
    lengths = arrays.run_lengths(run_starts, len(positions)) + window - 1
    positions = positions[run_starts]
    rows = rows[run_starts]
    is_duplicate = is_duplicate[run_starts]
    spans = _build_span_table(
        indexed.drop_columns("data").take(rows), positions - offsets[rows], lengths
    )
    results = [
        _build_span_table(copies, 0, pc.binary_length(copies["data"]).to_numpy()),
        spans.filter(is_duplicate),
    ]
    if shard["salted"][0].as_py():
        pending = arrays.gather_byte_ranges(
            text, positions[~is_duplicate], lengths[~is_duplicate]
        )
        results.append(
            spans.filter(~is_duplicate)
            .drop_columns("unsettled")
            .append_column("unsettled", pending)
        )
    return pa.concat_tables(results)


def _has_earlier_occurrence(classes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose equivalence class also contains a smaller document id."""
    min_doc_ids = np.full(classes.max() + 1, doc_ids.max())
    np.minimum.at(min_doc_ids, classes, doc_ids)
    return doc_ids > min_doc_ids[classes]


def _build_span_table(
    passages: pa.Table, offsets: np.ndarray | int, lengths: np.ndarray
) -> pa.Table:
    starts = passages["start"].to_numpy() + offsets
    span_columns = {
        "start": starts,
        "stop": starts + lengths,
        "unsettled": pa.nulls(len(starts), pa.binary()),
    }
    return pa.table({name: passages[name] for name in _ROW_KEY} | span_columns)


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, "data", _SLICE_BYTES):
        removed = [_merge_spans(spans or ()) for spans in batch["spans"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
                "removed": pa.array(removed, _SPANS_TYPE),
                "kept": pa.array(
                    map(_remove_spans, batch["data"].to_pylist(), removed), pa.binary()
                ),
            }
        )


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return b"".join(
        data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
