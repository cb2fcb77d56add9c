"""Vectorized XXH64 hashing of short byte strings. Results match Spark's `xxhash64`, interpreted as unsigned."""

import numpy as np
import xxhash

SEED = 42

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` whose i-th element is the `dtype` value at byte offset i."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each slice `data[start:end]`.

    Strings shorter than one stripe, such as words and most shingles, are grouped by length and hashed in batches.
    """
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    length_counts = np.bincount(lengths, minlength=_STRIPE_BYTES + 1)
    *short_groups, long_indices = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(length_counts)[:-1]
    )
    for length, indices in enumerate(short_groups):
        if len(indices):
            hashes[indices] = _hash_fixed_length(data, starts[indices], length)
    view = data.data
    hashes[long_indices] = [
        xxhash.xxh64_intdigest(view[start:end], SEED)
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    ]
    return hashes


def chain(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Hash sequences by combining the hash of each prefix with the hash of the last item."""
    return _avalanche(_rotate_left(prefix_hashes, 27) * _P1 + item_hashes)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique hashes, their first-occurrence indices and the inverse indices, as in `np.unique`.

    NumPy's `sort` is much faster than `argsort`, so each hash's index is packed into its low bits before sorting. The
    few hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.arange(len(hashes), dtype=np.uint64)
    order |= hashes & ~index_mask
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] < hashes[:-1]).any():
        permutation = np.argsort(hashes, kind="stable")
        hashes = hashes.take(permutation)
        order = order.take(permutation)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    group_starts = np.flatnonzero(is_first)
    return hashes.take(group_starts), order.take(group_starts), inverse


def _hash_fixed_length(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    state = np.full(len(starts), _P5 + np.uint64(SEED + length))
    for offset in range(0, length - 7, 8):
        state ^= (
            _rotate_left(unaligned_view(data, "<u8")[starts + offset] * _P2, 31) * _P1
        )
        state = _rotate_left(state, 27) * _P1 + _P4
    if length & 4:
        state ^= (
            unaligned_view(data, "<u4")[starts + (length & ~7)].astype(np.uint64) * _P1
        )
        state = _rotate_left(state, 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        state ^= data[starts + offset].astype(np.uint64) * _P5
        state = _rotate_left(state, 11) * _P1
    return _avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _avalanche(state: np.ndarray) -> np.ndarray:
    state = (state ^ (state >> np.uint64(33))) * _P2
    state = (state ^ (state >> np.uint64(29))) * _P3
    return state ^ (state >> np.uint64(32))
