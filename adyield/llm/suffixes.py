"""Suffix arrays and longest previous factors (LPF) for the suffixes within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def suffix_arrays(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each column index of a byte matrix and the sort order of the suffixes starting there.

    Columns are processed right to left. Each order is induced from the previous one by a counting
    sort on a single byte.
    """
    columns = np.ascontiguousarray(rows.T)
    order = np.arange(len(rows))
    for column in reversed(range(len(columns))):
        order = order[np.argsort(columns[column][order], kind="stable")]
        yield column, order


def common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each row and the previous row."""
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        (first_mismatch > 0) | mismatches[:, 0], first_mismatch, sorted_rows.shape[1]
    )
    return np.concatenate([[0], lcp]).astype(np.int32)


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and index of each suffix's nearest predecessor that starts earlier.

    Level j of the sparse tables holds the minimum of the 2**j entries ending at each index, so
    every search skips the later-starting suffixes in a logarithmic number of steps.
    """
    levels, step = [(1, positions, lcp)], 1
    while levels[-1][2].any():
        _, min_positions, min_lcp = levels[-1]
        next_level = (
            np.concatenate([table[:step], np.minimum(table[step:], table[:-step])])
            for table in (min_positions, min_lcp)
        )
        levels.append((2 * step, *next_level))
        step *= 2
    match_len = lcp
    match_idx = np.maximum(np.arange(len(lcp)) - 1, 0)
    for step, min_positions, min_lcp in reversed(levels):
        starts_later = min_positions[match_idx] >= positions
        match_len = np.where(
            starts_later, np.minimum(match_len, min_lcp[match_idx]), match_len
        )
        match_idx = np.maximum(match_idx - step * starts_later, 0)
    return match_len, match_idx


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and index of the longest earlier-starting match for each sorted suffix.

    Only the previous and next smaller positions in suffix order can give that match
    (Crochemore and Ilie 2008). The index is undefined where the length is zero.
    """
    prev_len, prev_idx = _previous_smaller(positions, lcp)
    next_len, next_idx = _previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))
    next_len = next_len[::-1]
    next_idx = len(lcp) - 1 - next_idx[::-1]
    return np.maximum(prev_len, next_len), np.where(
        prev_len >= next_len, prev_idx, next_idx
    )
