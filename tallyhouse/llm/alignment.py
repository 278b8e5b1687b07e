"""Compute the longest common subsequence (LCS) of two sequences in linear space."""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import numpy as np

# The dynamic programming (DP) table is filled in strips of this many columns to bound the size of the bitmasks.
_STRIP = 4096


def find_lcs_positions(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the ascending positions in ``left`` of a longest common subsequence with ``right``."""
    common_items = set(left).intersection(right)
    positions = [position for position, item in enumerate(left) if item in common_items]
    lcs_indices = _align_hirschberg(
        [left[position] for position in positions],
        [item for item in right if item in common_items],
    )
    return [positions[index] for index in lcs_indices]


def _align_hirschberg(left: list, right: list) -> list[int]:
    """Apply Hirschberg's algorithm (1975): halve ``left`` and split ``right`` to maximize the total LCS length."""
    if left == right:
        return list(range(len(left)))
    if len(left) <= 1 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _align_hirschberg(left[:mid], right[:split]) + [
        mid + position for position in _align_hirschberg(left[mid:], right[split:])
    ]


def _compute_lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): each DP row is one integer, with a zero bit wherever
    the LCS length increases.
    """
    carries, increments = [0] * len(left), [0]
    for start in range(0, len(right), _STRIP):
        strip, masks = right[start : start + _STRIP], defaultdict(int)
        for position, item in enumerate(strip):
            masks[item] |= 1 << position
        row = full_mask = (1 << len(strip)) - 1
        for row_index, item in enumerate(left):
            matched = row & masks.get(item, 0)
            total = row + matched + carries[row_index]
            row, carries[row_index] = (total | row - matched) & full_mask, total >> len(
                strip
            )
        increments += [bit == "0" for bit in reversed(f"{row:0{len(strip)}b}")]
    return np.cumsum(increments)
