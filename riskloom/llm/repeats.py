"""Remove repeated substrings using a distributed, sparse suffix array.

A byte is removed if it lies in a window of `min_bytes` that also occurs at another position. Sorting every suffix
would shuffle each byte `min_bytes` times. Equal windows have their anchor at the same offset, so only the suffixes at
anchors need sorting: two windows are equal if and only if they match both from the anchor to the window's end and from
the anchor back to its start.

1. Sampled splitters range-partition the suffixes by their leading bytes. Ties are broken by position to handle skew,
   so a substring shared by a third of all documents is spread over as many buckets as needed.
2. Each bucket is sorted by multikey quicksort, forward and backward from the anchors. The longest common prefixes of
   adjacent rows identify its repeated windows.
3. Suffixes that share their leading bytes with a splitter may have a match in another bucket. Each bucket emits their
   distinct windows, which are compared across bucket boundaries by 128-bit digest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from riskloom.llm.frames import identity, releasing_shuffles, ensure_parallelism, text
from riskloom.llm.hashing import chain
from riskloom.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    coalesce_tables,
)
from riskloom.llm.suffix_sort import (
    DIGIT_BYTES,
    SortedStrings,
    iter_anchored_segments,
    extract_substrings,
)
from riskloom.llm.texts import iter_chunks, to_utf8_buffers
from riskloom.runtime import checkpoint

MIN_BYTES = 200
BUCKET_BYTES = 5 << 20

_PREFIX_BYTES = 24
# Sort keys are 32 bytes, so these limits cap the splitters at 32 MB and the sample at 128 MB.
_MAX_BUCKETS = 1 << 20
_MAX_SAMPLE_SIZE = 1 << 22
_SAMPLES_PER_BUCKET = 48
_CHUNK_BYTES = 8 << 20
_SEGMENTS, _WINDOWS, _SPANS = range(3)
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the binary `remainder` for each row of `documents`.

    Spans are maximal ranges of UTF-8 bytes, from `start` to an exclusive `end`, and may split a multi-byte character.
    Every occurrence of a repeat is removed, including overlapping occurrences and those within a single document.
    Matches are computed on the original input and never cross document boundaries. Nothing is removed from null or
    short texts. Duplicate rows count as repeats of each other. Empty input returns no rows. `bucket_bytes` sets the
    amount of input text per bucket and does not affect the result.
    """
    if not DIGIT_BYTES <= min_bytes <= 1 << 14:
        raise ValueError("min_bytes must be from 8 to 16,384")
    texts = ensure_parallelism(documents.select(identity(), text()))
    flattened_df = texts.select("identity.*", "text")
    job = _SuffixSort.sampled(flattened_df, min_bytes, bucket_bytes, fan_out)
    # Row order decides which of two equal segments is shuffled, so sort to keep task retries deterministic.
    segments = flattened_df.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        job.deal_out, MESSAGE_SCHEMA
    )
    bucket_results = job.buckets.receive(segments, job.sort_bucket, MESSAGE_SCHEMA)
    spans = job.results.receive(
        bucket_results,
        _match_across_buckets,
        "doc_id long, text_hash long, start int, end int",
    )
    by_document = spans.groupBy(struct(*_DOCUMENT_KEY).alias("identity"))
    with releasing_shuffles(documents.sparkSession):
        repeats = checkpoint(
            by_document.agg(
                sort_array(collect_set(struct("start", "end"))).alias("spans")
            )
        )

    remove_spans_udf = arrow_udf(
        _remove_spans,
        "struct<spans: array<struct<start: long, end: long>>, remainder: binary>",
    )
    joined_df = texts.join(repeats, "identity", "left").withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return joined_df.select(
        "identity.doc_id", octet_length("text").cast("long").alias("n_bytes"), "cut.*"
    )


@dataclass(frozen=True)
class _SuffixSort:
    window: int
    lead: int
    splitters: np.ndarray
    buckets: Exchange
    results: Exchange

    @classmethod
    def sampled(
        cls, texts: DataFrame, window: int, bucket_bytes: int, fan_out: int
    ) -> "_SuffixSort":
        lead = min(_PREFIX_BYTES, window)
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_rows, total_bytes = texts.agg(
            count("*"), zeroifnull(F.sum(octet_length("text")))
        ).first()
        num_buckets = min(
            max(math.ceil(total_bytes / bucket_bytes), parallelism), _MAX_BUCKETS
        )
        sample_size = min(_SAMPLES_PER_BUCKET * num_buckets, _MAX_SAMPLE_SIZE)
        row_fraction = min(sample_size / max(num_rows, 1), 1.0)
        sampler = partial(
            _sample_keys,
            window=window,
            lead=lead,
            per_byte=sample_size / max(total_bytes * row_fraction, 1),
        )
        keys = (
            texts.sample(row_fraction, seed=0)
            .mapInArrow(sampler, "key binary")
            .toArrow()["key"]
        )
        keys = np.sort(np.frombuffer(to_utf8_buffers(keys)[0], f"S{lead + 8}"))
        splitters = np.unique(
            keys[np.arange(1, num_buckets) * len(keys) // num_buckets]
            if len(keys)
            else keys
        )

        # Spans are much smaller than their segments, but boundary windows are several times larger.
        num_boundary_keys = np.isin(
            keys.astype(f"S{lead}"), splitters.astype(f"S{lead}")
        ).sum() - len(splitters)
        num_result_shards = max(
            math.ceil(
                num_buckets * (1 / 16 + 4 * num_boundary_keys / max(len(keys), 1))
            ),
            parallelism,
        )
        return cls(
            window,
            lead,
            splitters,
            Exchange(len(splitters) + 1, fan_out),
            Exchange(num_result_shards, fan_out),
        )

    def deal_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each segment to its suffix's bucket. Duplicates in a chunk are marked as repeats and sent only once."""
        for batch in iter_chunks(batches, _CHUNK_BYTES):
            data, offsets = to_utf8_buffers(batch["text"])
            raw, documents = data.tobytes(), pa.table(batch.select(_DOCUMENT_KEY))
            seen, unique_blocks, repeat_ends = (
                {},
                [np.empty((4, 0), np.int64)],
                np.zeros(len(data), np.int32),
            )
            for block in iter_anchored_segments(data, offsets, self.window, self.lead):
                _, starts, ends, _ = block
                first_starts = np.array(
                    [
                        seen.setdefault(raw[a:b], a)
                        for a, b in zip(starts.tolist(), ends.tolist())
                    ],
                    int,
                )
                is_duplicate = starts != first_starts
                unique_blocks.append(block[:, ~is_duplicate])
                for repeat_starts in (first_starts[is_duplicate], starts[is_duplicate]):
                    repeat_ends[repeat_starts] = (
                        repeat_starts + (ends - starts)[is_duplicate]
                    )

            doc_indices, starts, _, anchors = np.concatenate(unique_blocks, axis=1)
            segments = _build_position_table(
                documents,
                doc_indices,
                start=starts - offsets[doc_indices],
                anchor=anchors - starts,
            )
            segments = segments.append_column(
                "bytes", pa.array(list(seen), pa.binary())
            )
            del seen, raw
            keys = _build_sort_keys(data, anchors, self.lead, segments)
            yield self.buckets.pack(
                segments, np.searchsorted(self.splitters, keys), _SEGMENTS
            )

            starts, ends = _merge_overlapping_segments(repeat_ends)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            spans = _build_position_table(
                documents,
                doc_indices,
                start=starts - offsets[doc_indices],
                end=ends - offsets[doc_indices],
            )
            yield self.buckets.pack(
                spans,
                np.repeat(
                    self.buckets.shard_of(_hash_document_keys(spans[:1])), len(spans)
                ),
                _SPANS,
            )

    def sort_bucket(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        spans = []
        boundaries = self.splitters[max(inbox.shard - 1, 0) : inbox.shard + 1]
        for segments in coalesce_tables(inbox.read(_SEGMENTS), math.inf):
            bucket = _Bucket(segments, self.window, self.lead, boundaries)
            for windows in coalesce_tables(bucket.compare(), _CHUNK_BYTES):
                digests = np.frombuffer(
                    to_utf8_buffers(windows["digest"])[0], np.uint64
                )[::2]
                yield self.results.pack(
                    windows, self.results.shard_of(digests), _WINDOWS
                )
            spans.append(bucket.repeated_spans())
        for table in coalesce_tables([*spans, *inbox.read(_SPANS)], _CHUNK_BYTES):
            yield self.results.pack(
                table, self.results.shard_of(_hash_document_keys(table)), _SPANS
            )


class _Bucket:
    """The segments in one range partition of suffixes. "Before" and "after" count bytes on each side of the anchor."""

    def __init__(
        self, segments: pa.Table, window: int, lead: int, splitters: np.ndarray
    ):
        self._documents = segments.select(_DOCUMENT_KEY)
        self._window = window
        self._lead = lead
        self._data, offsets = to_utf8_buffers(segments["bytes"])
        bytes_before = segments["anchor"].to_numpy()
        anchors = offsets[:-1] + bytes_before
        bytes_after = np.diff(offsets) - bytes_before
        suffixes = extract_substrings(self._data, anchors, window)
        at_boundary = np.isin(
            suffixes[:, :lead].copy().view(f"S{lead}")[:, 0],
            splitters.astype(f"S{lead}"),
        )
        self._forwards = SortedStrings(suffixes)
        forward_lcp = self._forwards.longest_matches()

        # Only these rows can contain a repeat, and only in the windows covered by their longest matches.
        self._rows = rows = np.flatnonzero((forward_lcp >= lead) | at_boundary)
        self._anchors = anchors[rows]
        self._at_boundary = at_boundary[rows]
        self._positions = (segments["start"].to_numpy() + bytes_before)[rows]
        reversed_prefixes = extract_substrings(
            self._data[::-1], len(self._data) - self._anchors, window - lead + 1
        )
        self._backwards = SortedStrings(reversed_prefixes)
        boundary_lcp = np.where(self._at_boundary, window, 0)
        self._most_before = np.minimum(
            bytes_before[rows],
            np.maximum(self._backwards.longest_matches(), boundary_lcp),
        )
        self._least_before = window - np.minimum(
            bytes_after[rows], np.maximum(forward_lcp[rows], boundary_lcp)
        )
        self._first_repeat = np.full(len(rows), window)
        self._last_repeat = np.full(len(rows), -1)

    def compare(self) -> Iterator[pa.Table]:
        """Find the repeated windows for each anchor offset, and yield the distinct windows at the bucket boundaries."""
        for anchor_offset in range(self._window - self._lead + 1):
            rows = np.flatnonzero(
                (self._least_before <= anchor_offset)
                & (anchor_offset <= self._most_before)
            )
            forward_ids = self._forwards.intervals(
                self._rows[rows], self._window - anchor_offset
            )
            window_ids = forward_ids << 32 | self._backwards.intervals(
                rows, anchor_offset
            )
            _, first_indices, inverse, counts = np.unique(
                window_ids, return_index=True, return_inverse=True, return_counts=True
            )
            repeated_rows = rows[counts[inverse] > 1]
            self._first_repeat[repeated_rows] = np.minimum(
                self._first_repeat[repeated_rows], anchor_offset
            )
            self._last_repeat[repeated_rows] = anchor_offset

            boundary_rows = rows[first_indices][self._at_boundary[rows[first_indices]]]
            if len(boundary_rows):
                view, starts = (
                    self._data.data,
                    (self._anchors[boundary_rows] - anchor_offset).tolist(),
                )
                digests = [
                    xxhash.xxh3_128_digest(view[start : start + self._window])
                    for start in starts
                ]
                yield self._spans(
                    boundary_rows, anchor_offset, anchor_offset
                ).append_column("digest", pa.array(digests, pa.binary()))

    def repeated_spans(self) -> pa.Table:
        """Return one span per segment with repeats, as all its windows overlap at the anchor. Call after `compare`."""
        rows = np.flatnonzero(self._last_repeat >= 0)
        return self._spans(rows, self._last_repeat[rows], self._first_repeat[rows])

    def _spans(self, rows: np.ndarray, max_offset, min_offset) -> pa.Table:
        anchors = self._positions[rows]
        return _build_position_table(
            self._documents,
            self._rows[rows],
            start=anchors - max_offset,
            end=anchors - min_offset + self._window,
        )


def _build_position_table(
    documents: pa.Table, rows: np.ndarray, **positions: np.ndarray
) -> pa.Table:
    selected = documents.take(rows)
    positions = {name: values.astype(np.int32) for name, values in positions.items()}
    return pa.table({**dict(zip(selected.column_names, selected.columns)), **positions})


def _merge_overlapping_segments(
    ends_by_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping segments. Adjacent segments stay separate because they may belong to different documents."""
    starts = np.flatnonzero(ends_by_start)
    ends = ends_by_start[starts]
    is_run_start = starts >= np.concatenate([[0], ends])[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def _hash_document_keys(table: pa.Table) -> np.ndarray:
    """Hash the document key of each row."""
    return chain(
        *(table[name].fill_null(0).to_numpy().view(np.uint64) for name in _DOCUMENT_KEY)
    )


def _build_sort_keys(
    data: np.ndarray, anchors: np.ndarray, lead: int, segments: pa.Table
) -> np.ndarray:
    """Build each suffix's sort key from its leading bytes, followed by a hash of its position to break ties."""
    tiebreakers = chain(
        _hash_document_keys(segments), segments["start"].to_numpy().astype(np.uint64)
    )
    keys = np.hstack(
        [
            extract_substrings(data, anchors, lead)[:, :lead],
            tiebreakers.view(np.uint8).reshape(-1, 8),
        ]
    )
    return keys.view(f"S{lead + 8}")[:, 0]


def _sample_keys(
    batches: Iterator[pa.RecordBatch], window: int, lead: int, per_byte: float
) -> Iterator[pa.RecordBatch]:
    """Sample sort keys, weighting segments by window count so that the sample size is independent of text content."""
    rng = np.random.default_rng(0)
    for batch in iter_chunks(batches):
        data, offsets = to_utf8_buffers(batch["text"])
        sampled_blocks = [
            block[
                :,
                rng.random(block.shape[1])
                < per_byte * (block[2] - block[1] - window + 1),
            ]
            for block in iter_anchored_segments(data, offsets, window, lead)
        ]
        doc_indices, starts, _, anchors = np.concatenate(
            [np.empty((4, 0), np.int64), *sampled_blocks], axis=1
        )
        segments = _build_position_table(
            pa.table(batch.select(_DOCUMENT_KEY)),
            doc_indices,
            start=starts - offsets[doc_indices],
        )
        keys = _build_sort_keys(data, anchors, lead, segments)
        yield pa.record_batch(
            [pa.array(keys.view(f"V{lead + 8}").tolist(), pa.binary())], ["key"]
        )


def _match_across_buckets(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Yield the boundary windows emitted by more than one bucket, then the spans found within buckets."""
    for windows in coalesce_tables(inbox.read(_WINDOWS), math.inf):
        digest_ids = pc.dictionary_encode(
            windows["digest"].combine_chunks()
        ).indices.to_numpy()
        yield from windows.drop_columns("digest").filter(
            np.bincount(digest_ids)[digest_ids] > 1
        ).to_batches()
    for spans in coalesce_tables(inbox.read(_SPANS), _CHUNK_BYTES):
        yield from spans.to_batches()


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans, and return them with the bytes that remain outside them."""
    starts, ends = (field.to_pylist() for field in sorted_spans.flatten().flatten())
    span_offsets = [
        0,
        *np.cumsum(sorted_spans.value_lengths().fill_null(0).to_numpy()).tolist(),
    ]
    merged_spans, remainders = [], []
    for content, (lo, hi) in zip(texts.cast(pa.binary()), pairwise(span_offsets)):
        content, endpoints = content.as_py(), []
        for start, end in zip(starts[lo:hi], ends[lo:hi]):
            if endpoints and start <= endpoints[-1]:
                endpoints[-1] = max(endpoints[-1], end)
            else:
                endpoints += start, end
        merged_spans.append(list(zip(endpoints[::2], endpoints[1::2])))
        remainders.append(
            b"".join(
                content[a:b]
                for a, b in zip([0, *endpoints[1::2]], [*endpoints[::2], len(content)])
            )
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    columns = [
        pa.array(merged_spans, pa.list_(span_type)),
        pa.array(remainders, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "remainder"])
