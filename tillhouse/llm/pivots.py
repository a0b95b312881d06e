"""Find 64-bit fingerprints within a small Hamming distance of each other using a pivot distance table.

The table stores each fingerprint's Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, two rows that differ by more than the search radius in any coordinate cannot match, so
only the remaining candidate pairs are verified. See Micó, Oncina and Vidal (1994).

The table is partitioned by cell. A cell contains the fingerprints that agree on a subset of bit blocks.
A matching pair differs in only a few blocks, so it always shares at least one cell.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    lit,
    sequence,
    transform,
)

from tillhouse.llm.arrays import random_odd_uint64, run_lengths, run_starts
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.scratch import materialize

N_PIVOTS = 32
MAX_CELL_ROWS = 2048
_BITS = 64
# Target number of unrelated fingerprints that collide in one cell.
_EXPECTED_CELL_ROWS = 32


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = N_PIVOTS,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance``.

    The input must hold distinct ``fingerprint`` values. Each cell emits a spanning forest of its verified pairs,
    which is deterministic across task retries. Cells with more than ``cell_rows`` fingerprints are split until
    they fit, without losing any pairs.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    masks = array(
        *map(_bitmask_literal, _cell_masks(fingerprints.count(), max_distance))
    )
    cells = _split_oversized_cells(
        _assign_cells(fingerprints, masks),
        max_distance,
        max(cell_rows, 1 << max_distance),
    )
    pivots = map(_bitmask_literal, random_odd_uint64(n_pivots).tolist())
    distances = array(
        *(
            bit_count(col("fingerprint").bitwiseXOR(pivot)).cast("byte")
            for pivot in pivots
        )
    )
    return (
        cells.repartition("mask", "cell")
        .withColumn("distances", distances)
        .sortWithinPartitions("mask", "cell", col("distances")[0], "fingerprint")
        .mapInArrow(partial(_link_cells, max_distance), "one long, other long")
    )


def _bitmask_literal(bits: int) -> Column:
    return lit(bits - (bits >> (_BITS - 1) << _BITS)).cast("long")


def _cell_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return all masks that omit ``max_distance`` bit blocks. Larger inputs use more blocks to keep cells small."""
    n_blocks = max_distance + 1
    while n_blocks < 2 * (max_distance + 1) and (
        n_fingerprints >> (_BITS * (n_blocks - max_distance) // n_blocks)
        > _EXPECTED_CELL_ROWS
    ):
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _assign_cells(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("cell", col("fingerprint").bitwiseAND(col("mask")))


def _split_oversized_cells(
    cells: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Split each oversized cell on its varying bits. Each pass fixes more bits, which guarantees termination."""
    finalized_cells = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = cells.groupBy("mask", "cell").agg(
            count("*").alias("n_rows"), varying_bits.alias("varying")
        )
        oversized = cell_stats.filter(col("n_rows") > cell_rows)
        oversized = materialize(
            oversized.select(
                "mask", "cell", _refine_masks(max_distance + 1).alias("finer")
            )
        )
        if oversized.isEmpty():
            return union_by_name([*finalized_cells, cells])
        joined = materialize(skew_join(cells, oversized, ["mask", "cell"], "left"))
        finalized_cells.append(joined.filter(col("finer").isNull()).drop("finer"))
        cells = _assign_cells(joined, col("finer")).distinct()


def _refine_masks(n_blocks: int) -> Column:
    """Assign a cell's varying bits to blocks round-robin and return the cell's mask extended by each block."""
    single_bits = array(*(_bitmask_literal(1 << bit) for bit in range(_BITS)))
    varying_bits = F.filter(
        single_bits, lambda bit: col("varying").bitwiseAND(bit) != 0
    )

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(varying_bits, lambda _, index: index % n_blocks == block)
        return aggregate(block_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(n_blocks - 1)), extend_mask)


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's edges. Cells can span batches, so a batch's last cell is searched again with the next."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        starts = run_starts(rows["mask"].to_numpy(), rows["cell"].to_numpy())
        sizes = run_lengths(starts, len(rows))
        fingerprints = rows["fingerprint"].to_numpy()
        distances = rows["distances"].flatten().to_numpy().reshape(len(rows), -1)
        roots = np.arange(len(rows))
        for left, right in _candidate_pairs(
            distances, np.repeat(starts + sizes, sizes), max_distance
        ):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _merge_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(rows)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )
        carryover = [rows.slice(starts[-1])]


def _candidate_pairs(
    distances: np.ndarray, cell_ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs that pass the pivot filter. Cells are sorted by first-pivot distance, so scans stop early."""
    left = np.arange(len(distances))
    for step in range(1, len(distances)):
        left = left[left + step < cell_ends[left]]
        left = left[distances[left + step, 0] - distances[left, 0] <= max_distance]
        if not len(left):
            return
        candidates = left[
            np.abs(distances[left] - distances[left + step]).max(axis=1) <= max_distance
        ]
        yield candidates, candidates + step


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs and return the smallest row index in each row's component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
