"""Task-local suffix array routines: anchor selection and multikey quicksort of a bucket."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.hashing import unaligned_view

DIGIT_BYTES = 8

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, lead: int
) -> Iterator[np.ndarray]:
    """Yield segments as four-row arrays (text index, start, end, anchor) for the texts at `offsets` in `data`.

    A window's anchor is its minimizer: the position whose next eight bytes have the lowest hash, among those with at
    least `lead` bytes left in the window. It depends only on the window's bytes, so equal windows have their anchor at
    the same offset. Adjacent windows usually share an anchor, and a segment is a run of windows that do.
    """
    num_candidates = window - lead + 1
    digits = unaligned_view(data, "<u8")
    for block_start in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        num_windows = min(_BLOCK_WINDOWS, len(data) - window + 1 - block_start)
        minimizers = (
            digits[block_start : block_start + num_windows + num_candidates - 1]
            * _GOLDEN_RATIO
            & ~_POSITION_MASK
        )
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        width = 1
        while step := min(width, num_candidates - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        run_bounds = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [num_windows]]
        )
        anchors = block_start + (minimizers[run_bounds[:-1]] & _POSITION_MASK).astype(
            np.int64
        )
        text_indices = np.searchsorted(offsets, anchors, "right") - 1
        starts = np.maximum(block_start + run_bounds[:-1], offsets[text_indices])
        ends = np.minimum(
            block_start + run_bounds[1:] - 1 + window, offsets[text_indices + 1]
        )
        yield np.stack([text_indices, starts, ends, anchors])[
            :, ends - starts >= window
        ]


def extract_substrings(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a matrix of the bytes starting at each position, with `length` rounded up to a multiple of `DIGIT_BYTES`."""
    width = -(-length // DIGIT_BYTES) * DIGIT_BYTES
    return sliding_window_view(np.pad(data, (0, width)), width)[positions]


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997), using 8-byte digits.

    Each partition is split three ways around a pivot digit, and only the rows equal to the pivot advance to the next
    digit. All partitions are processed together in each iteration, so the per-row work is vectorized in NumPy.
    """
    digits = strings.view(">u8")
    ranks, rows = np.zeros(len(strings), np.int64), np.arange(len(strings))
    starts, sizes, depths = np.array([0]), np.array([len(strings)]), np.array([0])
    rng = np.random.default_rng(0)
    while len(rows):
        offsets = np.cumsum(sizes) - sizes
        row_digits = digits[rows, np.repeat(depths, sizes)].astype(np.uint64)
        pivots = np.repeat(row_digits[offsets + rng.integers(sizes)], sizes)
        masks = row_digits < pivots, row_digits == pivots, row_digits > pivots
        num_less, num_equal, num_greater = (
            np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        starts = np.concatenate(
            [starts, starts + num_less, starts + num_less + num_equal]
        )
        sizes, depths = np.concatenate(
            [num_less, num_equal, num_greater]
        ), np.concatenate([depths, depths + 1, depths])

        is_sorted = (sizes < 2) | (depths == digits.shape[1])
        is_ranked = np.repeat(is_sorted, sizes)
        ranks[rows.compress(is_ranked)] = np.repeat(starts[is_sorted], sizes[is_sorted])
        rows = rows.compress(~is_ranked)
        starts, sizes, depths = (
            values.compress(~is_sorted) for values in (starts, sizes, depths)
        )
    return np.argsort(ranks, kind="stable")


class SortedStrings:
    """The sort order of a byte matrix's rows, with the longest common prefix (LCP) array of adjacent rows."""

    def __init__(self, strings: np.ndarray):
        order = multikey_quicksort(strings)
        sorted_strings = strings[order]
        mismatches = sorted_strings[1:] != sorted_strings[:-1]
        self._places = np.argsort(order)
        self._common = np.zeros(len(order) + 1, np.int64)
        self._common[1:-1] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )

    def longest_matches(self) -> np.ndarray:
        """Return each row's maximum LCP length with any other row, which is always attained by a sorted neighbour."""
        return np.maximum(self._common[:-1], self._common[1:])[self._places]

    def intervals(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Return a group id for each of `rows`. Rows share an id if and only if their first `length` bytes match."""
        return np.searchsorted(
            np.flatnonzero(self._common < length), self._places[rows], "right"
        )
