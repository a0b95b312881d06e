"""Group the positions in a text shard by common prefix, using the Burrows-Wheeler transform (BWT).

Longest common prefix (LCP) values are computed in increasing order by breadth-first backward extension of
suffix-array intervals, stopping at the requested length. See Beller, Gog, Ohlebusch and Schnattinger,
"Computing the Longest Common Prefix Array Based on the Burrows-Wheeler Transform" (2013).

The text is treated as cyclic, so no byte value is reserved as a terminator.
"""

import numpy as np

from tillhouse.llm.arrays import run_lengths, run_starts


def prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Two positions share an id if and only if their next ``length`` bytes match."""
    suffixes = suffix_array(text, length)
    classes = np.empty(len(text), np.int64)
    classes[suffixes] = np.cumsum(bounded_lcp(text[suffixes - 1], length) < length) - 1
    return classes


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return positions sorted by their first ``depth`` bytes, which suffices for backward extension to that length."""
    cyclic_text = np.resize(text, len(text) + 8)
    keys = np.ndarray(len(text), ">u8", cyclic_text, strides=1).astype(np.uint64)
    sorted_bytes = 8
    order = _radix_argsort(keys)
    while sorted_bytes < depth:
        starts = run_starts(keys[order])
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.repeat(
            np.arange(len(starts), dtype=np.uint64), run_lengths(starts, len(text))
        )
        # Build the next sort key by packing as many consecutive ranks as fit in 64 bits.
        rank_bits = len(starts).bit_length()
        n_ranks = min(64 // rank_bits, -(-depth // sorted_bytes))
        keys = ranks
        for i in range(1, n_ranks):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_bytes)
        order = _radix_argsort(keys)
        sorted_bytes = sorted_bytes * n_ranks
    return order


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort 64-bit keys by their 16-bit digits, which NumPy radix-sorts in linear time."""
    digits = keys.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
    return np.lexsort(np.ascontiguousarray(digits.T))


def bounded_lcp(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length in bytes of each suffix-array row and the previous row, capped at ``limit``."""
    n_rows = len(bwt)
    lf_mapping = np.empty(n_rows, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(n_rows)
    lcp = np.full(n_rows + 1, limit, np.min_scalar_type(limit))
    lcp[[0, n_rows]] = 0

    # The frontier holds the rows of all intervals for the current prefix length, starting with the empty string.
    rows = np.arange(n_rows)
    interval_ids = np.zeros(n_rows, np.int32)
    for length in range(limit):
        preceding_bytes = bwt[rows]
        sort_order = np.argsort(preceding_bytes, kind="stable")
        rows = lf_mapping[rows][sort_order]
        starts = run_starts(interval_ids[sort_order], preceding_bytes[sort_order])
        sizes = run_lengths(starts, len(rows))
        # A row's LCP is set by the shortest string whose interval ends there. Only that string is extended further.
        ends = rows[starts] + sizes
        is_unset = lcp[ends] == limit
        if not is_unset.any():
            break
        lcp[ends[is_unset]] = length
        rows = rows[np.repeat(is_unset, sizes)]
        sizes = sizes[is_unset]
        interval_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return lcp[:-1]
