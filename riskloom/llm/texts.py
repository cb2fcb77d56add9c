"""Vectorized operations on batches of texts stored as flat byte arrays, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.hashing import chain, xxh64

SPACE = ord(" ")
# Intermediate arrays are about 20x the size of their texts. This chunk size keeps them close to the CPU cache size.
CHUNK_BYTES = 1 << 20


def to_utf8_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their `len(strings) + 1` offsets. Nulls are treated as empty."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the bytes. This is the inverse of `to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    data, offsets = to_utf8_buffers(strings)
    return xxh64(data, offsets[:-1], offsets[1:])


def get_chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices covering the texts, each with at most `chunk_bytes` bytes excluding its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // chunk_bytes)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying `get_chunk_slices` to their `text` column."""
    return (
        batch[rows]
        for batch in batches
        if len(batch)
        for rows in get_chunk_slices(batch["text"], chunk_bytes)
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. The last offset must equal `len(values)`."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def segment_counts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the `flags` that are set between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode("ascii")])


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return is_between(data | 0x20, "a", "z") | (data >= 0x80)


class TokenizedTexts:
    """A batch of texts tokenized into words on whitespace.

    `data` holds every word followed by one space, so consecutive words are already joined. Word i and its space are
    `data[bounds[i]:bounds[i + 1]]`, and text t has the word indices from `first[t]` up to `first[t + 1]`, exclusive.
    `lower` lowercases A-Z only.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        data, offsets = to_utf8_buffers(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", b" "
            )
        )
        in_word = ~((data == SPACE) | is_between(data, "\t", "\r"))
        after_word = np.roll(in_word, 1)
        self.data = data[in_word | after_word]
        word_ends = np.flatnonzero(
            (self.data == SPACE) | is_between(self.data, "\t", "\r")
        )
        self.data[word_ends] = SPACE
        if lower:
            self.data |= is_between(self.data, "A", "Z") * np.uint8(0x20)
        self.bounds = np.concatenate([[0], word_ends + 1])
        dropped_before = np.searchsorted(
            np.flatnonzero(~(in_word | after_word)), offsets
        )
        self.offsets = offsets - dropped_before
        self.first = np.searchsorted(self.bounds, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return xxh64(self.data, self.bounds[:-1], self.bounds[1:] - 1)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every window of `width` words that lies within a single text."""
        starts = np.flatnonzero(
            np.arange(len(self)) + width <= np.repeat(self.first[1:], self.counts)
        )
        return (
            starts,
            reduce(chain, (np.roll(hashes, -step) for step in range(width)))[starts],
        )

    def min_hashes(
        self, hashes: np.ndarray, width: int, num_permutations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the texts with at least `width` words, and a MinHash signature row for each."""
        starts, window_hashes = self.windows(hashes, width)
        text_indices = np.flatnonzero(self.counts >= width)
        window_offsets = np.searchsorted(starts, self.first[text_indices])
        factors = chain(
            np.arange(num_permutations, dtype=np.uint64), np.uint64(1)
        ) | np.uint64(1)
        return text_indices, np.stack(
            [
                np.minimum.reduceat(window_hashes * factor, window_offsets)
                for factor in factors
            ],
            axis=1,
        )

    def in_repeated_windows(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words in any `width`-word window that repeats in its text, compared by 64-bit hash."""
        starts, window_hashes = self.windows(hashes, width)
        window_hashes = chain(self.owners()[starts].astype(np.uint64), window_hashes)
        sorted_hashes = np.sort(window_hashes)
        is_repeated = pc.is_in(
            window_hashes,
            pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
        )
        is_covered = np.zeros(len(self), bool)
        is_covered[
            np.add.outer(
                starts[is_repeated.to_numpy(zero_copy_only=False)], np.arange(width)
            )
        ] = True
        return is_covered


class CodedTexts(NamedTuple):
    """Losslessly dictionary-encoded texts. They compress well, and each distinct token is hashed only once.

    A token is a word with its trailing whitespace. `codes` holds each token's index in `vocabulary`, which is sorted by
    descending frequency. Each text has `counts` tokens after its `leading` whitespace, which is null for a null text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    leading: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "CodedTexts":
        data, offsets = to_utf8_buffers(pc.ascii_ltrim_whitespace(texts))
        is_space = (data == SPACE) | is_between(data, "\t", "\r")
        is_boundary = np.empty(len(data) + 1, bool)
        np.greater(is_space[:-1], is_space[1:], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        tokens = from_utf8_buffers(data, bounds).dictionary_encode()
        frequencies = pa.table(
            {"uses": np.bincount(tokens.indices.to_numpy()), "piece": tokens.dictionary}
        )
        order = pc.sort_indices(
            frequencies, [("uses", "descending"), ("piece", "ascending")]
        ).to_numpy()
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        codes = ranks.take(tokens.indices.to_numpy())
        counts = np.diff(np.searchsorted(bounds, offsets))
        leading = pc.struct_field(
            pc.extract_regex(texts, r"^(?P<space>[\x20\x09-\x0D]*)"), "space"
        )
        return cls(tokens.dictionary.take(order), codes, counts, leading)

    def decoded(self) -> pa.Array:
        data, bounds = to_utf8_buffers(self.vocabulary.take(self.codes))
        trimmed_texts = from_utf8_buffers(
            data, bounds[np.concatenate([[0], np.cumsum(self.counts)])]
        )
        return pc.binary_join_element_wise(
            self.leading.cast(pa.binary()), trimmed_texts, b""
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(
            pc.ascii_rtrim_whitespace(self.vocabulary.view(pa.string()))
        ).take(self.codes)


def count_total_and_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of those duplicate an earlier line."""
    counts = np.zeros((2, len(texts)), np.int64)
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"").to_pylist()):
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        counts[:, row] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]
