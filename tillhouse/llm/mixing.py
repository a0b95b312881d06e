"""Resample sources to target weights by entropy balancing. See Hainmueller, "Entropy Balancing" (2012).

Of all sampling rates that give each source its target token count, those closest in relative entropy
to sampling every document once are ``min(max_copies, exp(tilt * size))``, with one exponential tilt per source.
The tilts minimise the convex dual, solved by Newton's method with one aggregation per iteration. Rates are then
rounded to integer copy counts.

Documents with the same source and size share a rate, so the solver runs on a table of (source, size) cells.
A source has at most one cell per distinct size, regardless of its document count.
"""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exp,
    floor,
    least,
    lit,
    log,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import select_texts, text_or_empty
from tillhouse.llm.verdicts import resample_documents
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_numbers
from tillhouse.storage.scratch import materialize

MAX_COPIES = 3
_TOLERANCE = 1e-4
_MAX_STEPS = 100
# exp() of this underflows to zero, the sampling rate for a source with a zero target.
_MIN_TILT = -1000.0


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).cast("long")


def round_robin_weights(documents: DataFrame, period: int = 3) -> DataFrame:
    """Assign each ``source`` a ``weight`` cycling from 1 to ``period``, in code point order with nulls last."""
    numbered = with_row_numbers(
        select_texts(documents, "source").select("source").distinct(),
        [asc_nulls_last("source")],
    )
    return numbered.select("source", ((col("row_no") - 1) % period + 1).alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``rate`` and ``copies``.

    A budget of ``share`` times the total word count is allocated by ``weight``; sources missing from ``weights`` get
    zero. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.
    ``copies`` is the rate rounded down or up based on a hash of the id, so reruns are deterministic.

    A null source is treated as a regular source. A null or blank text has size zero and is sampled once. Duplicate
    rows count as separate documents; rows with a null id are dropped.
    """
    return _build_plan(documents, weights, share, max_copies).drop("digest")


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Resample documents to the copy counts from ``plan_mix``, preserving ids and all other columns."""
    return resample_documents(
        documents, _digest(), _build_plan(documents, weights, share, max_copies)
    )


def _digest() -> Column:
    return xxhash64("source", text_or_empty())


def _build_plan(
    documents: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    derived_cols = [word_count(col("text")).alias("size"), _digest().alias("digest")]
    doc_sizes = materialize(
        select_texts(documents, "source").select("doc_id", "source", *derived_cols)
    )
    cells = materialize(
        doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n_documents"))
    )
    source_tilts = _fit_tilts(
        cells, _allocate_targets(cells, weights, share, max_copies), max_copies
    )
    cell_rates = skew_join(
        cells, source_tilts, ["source"], nulls_match=True
    ).withColumn("rate", _sampling_rate(max_copies))
    rounded = cell_rates.groupBy("source").applyInArrow(
        _round_cells, f"{cell_rates.schema.toDDL()}, rounded_up long"
    )

    # Row numbers are consecutive within a cell, so row_no % n_documents takes each value exactly once.
    numbered = with_row_numbers(
        doc_sizes, [col("source"), col("size"), xxhash64("doc_id"), col("digest")]
    )
    extra_copy = (col("row_no") % col("n_documents") < col("rounded_up")).cast("long")
    return skew_join(numbered, rounded, ["source", "size"], nulls_match=True).select(
        "doc_id",
        "digest",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        (floor("rate") + extra_copy).alias("copies"),
    )


def _allocate_targets(
    cells: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise tokens per unit weight until uncapped sources absorb the excess."""
    source_sizes = cells.groupBy("source").agg(
        F.sum(col("size") * col("n_documents")).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        skew_join(
            source_sizes, source_weights, ["source"], "left", nulls_match=True
        ).fillna({"weight": 0.0})
    )
    total_size, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if share < 0 or max_copies < 1 or (min_weight or 0) < 0:
        raise ValueError(
            "weights and share may not be negative, and max_copies must be at least 1"
        )

    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (share * total_size - (capped_tokens or 0))
                / uncapped_weight
            )
            <= level
        ):
            target = least(col("weight") * level, cap)
            return sources.select("source", "source_size", target.alias("target"))
        level = next_level


def _sampling_rate(max_copies: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(exponent >= math.log(max_copies), float(max_copies)).otherwise(
        exp(exponent)
    )


def _fit_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's fitted ``tilt``. Sources share no documents, so the dual's Hessian is diagonal."""
    target = col("target")
    tilt = col("tilt")
    max_tilt = math.log(max_copies)
    initial_tilt = (
        when(target == 0, _MIN_TILT)
        .when(target >= col("source_size") * max_copies, max_tilt)
        .otherwise(0.0)
    )
    lower_bound = least(log(try_divide(target, col("source_size"))), lit(0.0))
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lower_bound, "high": lit(max_tilt)}
    )

    cell_tokens = col("n_documents") * col("size") * _sampling_rate(max_copies)
    cell_curvature = when(tilt * col("size") <= max_tilt, cell_tokens * col("size"))
    tokens = col("tokens")
    converged = F.abs(tokens - target) <= _TOLERANCE * target
    low = when(tokens < target, tilt).otherwise(col("low"))
    high = when(tokens > target, tilt).otherwise(col("high"))
    # Take the Newton step on log(tokens), which is nearly linear in the tilt. Fall back to
    # bisection if the step would leave the interval that brackets the solution.
    newton = tilt - try_divide(
        log(try_divide(tokens, target)) * tokens, col("curvature")
    )
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_STEPS):
        totals = (
            skew_join(cells, state, ["source"], nulls_match=True)
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(
                F.sum(cell_tokens).alias("tokens"),
                F.sum(cell_curvature).alias("curvature"),
            )
        )
        # Round to single precision so the result does not depend on summation order across tasks.
        totals = totals.withColumns(
            {
                name: col(name).cast("float").cast("double")
                for name in ("tokens", "curvature")
            }
        )
        state = materialize(
            totals.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "met": converged}
            )
        )
        if state.filter(~col("met")).isEmpty():
            return state.select(*targets.columns, "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_STEPS} steps")


def _round_cells(cells: pa.Table) -> pa.Table:
    """Add ``rounded_up``, the number of documents in each of a source's cells whose rate is rounded up.

    Cells are processed in descending size order, so shorter documents compensate for earlier rounding error.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, counts, rates = (
        cells[name].to_pylist() for name in ("size", "n_documents", "rate")
    )
    eligible = [
        count if rate % 1 else 0 for count, rate in zip(counts, rates, strict=True)
    ]
    headroom = list(
        accumulate(
            (n * size for n, size in zip(eligible[::-1], sizes[::-1], strict=True)),
            initial=0,
        )
    )[-2::-1]
    floor_tokens = sum(
        count * size * math.floor(rate)
        for count, size, rate in zip(counts, sizes, rates, strict=True)
    )
    deficit = cells["target"][0].as_py() - floor_tokens
    fractional_tokens = sum(
        n * size * (rate % 1)
        for n, size, rate in zip(eligible, sizes, rates, strict=True)
    )

    rounded_up = []
    for size, n_eligible, rate, remaining_headroom in zip(
        sizes, eligible, rates, headroom, strict=True
    ):
        fractional_tokens -= n_eligible * size * (rate % 1)
        ideal_count = (
            min(max((deficit - fractional_tokens) / size, 0), n_eligible)
            if n_eligible
            else 0
        )
        unrecoverable_errors = {
            n: max(n * size - deficit, deficit - n * size - remaining_headroom, 0)
            for n in (math.floor(ideal_count), math.ceil(ideal_count))
        }
        _, _, best_count = min(
            (error, abs(n - ideal_count), n)
            for n, error in unrecoverable_errors.items()
        )
        rounded_up.append(best_count)
        deficit -= best_count * size
    return cells.append_column("rounded_up", pa.array(rounded_up, pa.int64()))
