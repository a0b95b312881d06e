"""Longest common subsequence (LCS) of two pages' lines in linear space. See Hirschberg (1975)."""

from collections.abc import Sequence

import numpy as np


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    codes = {item: code for code, item in enumerate(set(left) & set(right))}
    positions = [pos for pos, item in enumerate(left) if item in codes]
    matches = _hirschberg_align(
        [codes[left[pos]] for pos in positions],
        [codes[item] for item in right if item in codes],
        0,
    )
    return [positions[index] for index in matches]


def _hirschberg_align(left: list[int], right: list[int], offset: int) -> list[int]:
    # Fast path: one page's common lines are usually a subsequence of the other's, so no DP table is needed.
    remaining = iter(right)
    if all(item in remaining for item in left):
        return list(range(offset, offset + len(left)))
    if len(left) == 1 or not right:
        return []
    mid = len(left) // 2
    split = int(
        (
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        ).argmax()
    )
    return _hirschberg_align(left[:mid], right[:split], offset) + _hirschberg_align(
        left[mid:], right[split:], offset + mid
    )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    right_array = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right_array == item))
        )
    return row
