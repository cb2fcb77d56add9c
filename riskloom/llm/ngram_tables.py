"""Word n-grams encoded as byte strings, and the partitioning of n-gram tables into shards.

An n-gram is encoded as its words, each followed by a space. The empty word marks the start and the end of a text.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.hashing import xxh64
from riskloom.llm.parcels import Exchange
from riskloom.llm.texts import (
    SPACE,
    TokenizedTexts,
    from_utf8_buffers,
    hash_strings,
    get_chunk_slices,
    to_utf8_buffers,
)


def extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams ending at each word and end-of-text marker, with A-Z lowercased, and their count per text."""
    ngrams, counts = [], []
    for chunk_slice in get_chunk_slices(texts):
        words = TokenizedTexts(texts[chunk_slice], lower=True)
        padded = pc.binary_join_element_wise(
            b" " * (order - 1), from_utf8_buffers(words.data, words.offsets), b" ", b""
        )
        token_counts = words.counts + 1
        starts = np.arange(token_counts.sum()) + (order - 1) * np.repeat(
            np.arange(len(token_counts)), token_counts
        )
        ngrams.append(_slice_word_spans(padded, starts, order))
        counts.append(token_counts)
    return pa.concat_arrays(ngrams), np.concatenate(counts)


def get_contexts(ngrams: pa.Array, order: int) -> pa.Array:
    """Return each n-gram without its last word."""
    return _split_ngrams(ngrams, order, order - 1).take(
        np.arange(0, 2 * len(ngrams), 2)
    )


def get_suffixes(ngrams: pa.Array, order: int) -> pa.Array:
    """Return each n-gram without its first word."""
    return _split_ngrams(ngrams, order, 1).take(np.arange(1, 2 * len(ngrams), 2))


def lookup_indices(vocabulary: pa.ChunkedArray, keys: pa.Array) -> np.ndarray:
    """Return the index of each key in `vocabulary`, or -1 if it is missing."""
    return pc.index_in(keys, vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class NgramPartitioning:
    """Assigns the n-grams of one order to shards.

    N-grams are partitioned by context, which colocates all those needed to compute that context's backoff weight.
    `hot_contexts` have too many n-grams for one shard, so theirs are spread across all shards. `hot_grams` are
    replicated to every shard, so their occurrences can be routed to any of them.
    """

    exchange: Exchange
    order: int
    hot_contexts: pa.Array
    hot_grams: pa.Array = field(default_factory=lambda: pa.array([], pa.binary()))

    def shards(self, ngrams: pa.Array, salts: np.ndarray | None = None) -> np.ndarray:
        """Return the shard of each n-gram. If `salts` (hashes) are given, hot n-grams are partitioned by their salt."""
        data, offsets = to_utf8_buffers(
            _split_ngrams(ngrams, self.order, self.order - 1)
        )
        keys = xxh64(data, offsets[:-1:2], offsets[1::2])
        # Every hot n-gram has a hot context, so only these rows can need salting.
        hot_rows = (
            pc.indices_nonzero(
                pc.is_in(keys, pa.array(hash_strings(self.hot_contexts)))
            )
            .to_numpy()
            .view(np.int64)
        )
        keys[hot_rows] = xxh64(data, offsets[2 * hot_rows], offsets[2 * hot_rows + 2])
        if salts is not None:
            hot_rows = hot_rows[
                pc.indices_nonzero(
                    pc.is_in(keys[hot_rows], pa.array(hash_strings(self.hot_grams)))
                ).to_numpy()
            ]
            keys[hot_rows] = salts[hot_rows]
        return self.exchange.shard_of(keys)


def _slice_word_spans(strings: pa.Array, starts: np.ndarray, length: int) -> pa.Array:
    """Return the `length`-word span at each of `starts`, which index words across all strings. Spans may overlap."""
    data, _ = to_utf8_buffers(strings)
    word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    spans_by_phase = [
        from_utf8_buffers(data, word_offsets[phase::length]) for phase in range(length)
    ]
    phase_offsets = np.cumsum([0, *map(len, spans_by_phase)])
    return pa.concat_arrays(spans_by_phase).take(
        phase_offsets[starts % length] + starts // length
    )


def _split_ngrams(ngrams: pa.Array, order: int, prefix_length: int) -> pa.Array:
    """Split each n-gram into two consecutive strings: its first `prefix_length` words and the remainder."""
    data, offsets = to_utf8_buffers(ngrams)
    split_offsets = np.repeat(offsets, 2)[:-1]
    if prefix_length:
        split_offsets[1::2] = (
            np.flatnonzero(data == SPACE)[prefix_length - 1 :: order] + 1
        )
    return from_utf8_buffers(data, split_offsets)
