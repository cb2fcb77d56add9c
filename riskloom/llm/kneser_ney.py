"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) over all words and n-grams.

Texts are split into blocks, and each order is partitioned by 64-bit n-gram hash. Starting at the highest order, each
block sends its counts to the shards that own its n-grams. A shard aggregates them in a sorted hash array and returns
the sums to the requesting blocks. Counts are pre-aggregated per block, so frequent n-grams do not skew their shard.

N-grams take more space than their texts, so large corpora are shuffled in sequential waves. Requests are sent one hash
range at a time, without moving the stored blocks. The blocks are then joined with their responses, one subset at a
time, and rewritten with the data the next order needs. Each wave's shuffle files and old blocks are deleted before the
next wave starts.

The model scores its own training texts, so it uses leave-one-out scoring to prevent leakage: each token's own
occurrence is excluded from the counts, with the discounts unchanged. Exact and near duplicates share a weight of one.

The probability mass freed by unigram discounting goes to out-of-vocabulary words. A second model distributes it by word
shape (first character class, last character class and length). That model holds all trigrams of the 145 shapes and is
small enough to send to every task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, lit

from riskloom.llm.frames import releasing_shuffles
from riskloom.llm.hashing import chain, distinct
from riskloom.llm.parcels import (
    BUNDLE_SCHEMA,
    FAN_OUT,
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    bundle_messages,
    decode,
    coalesce_tables,
    iter_inboxes,
    pack_message,
    sum_by_key,
    unpack_messages,
)
from riskloom.llm.texts import (
    CodedTexts,
    TokenizedTexts,
    iter_chunks,
    is_any_of,
    is_between,
    is_letter,
    segment_sums,
)
from riskloom.llm.waves import FULL_HASH_RANGE, PARTS, ScratchTables, split_hash_ranges
from riskloom.runtime import checkpoint

DEFAULT_ORDER = 3
SHARD_BYTES = 12 << 20

BOUNDARY_TOKEN = 0
_BYTE_VALUES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES = np.select(
    [
        is_between(_BYTE_VALUES, "A", "Z"),
        is_letter(_BYTE_VALUES),
        is_between(_BYTE_VALUES, "0", "9"),
        is_any_of(_BYTE_VALUES, ".!?"),
        is_any_of(_BYTE_VALUES, ",;:"),
    ],
    range(5),
    default=5,
)
_NUM_BYTE_CLASSES = 6
_NUM_LENGTH_CLASSES = 4
NUM_SHAPES = 1 + _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * _NUM_LENGTH_CLASSES
_DUPLICATE_WINDOW = 5
_DUPLICATE_SIGNATURES = 6
_BLOCKS_PER_SHARD = 3
# Use one wave per this many shards, capped at the number of storage partitions.
_SHARDS_PER_WAVE = 8
# A third of an order's n-grams take less space than the stored texts, so more waves would only add scans of the texts.
_REQUEST_WAVES = 3
# Word hashes are already well mixed, so a polynomial hash with an odd base is enough for n-grams.
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
# Interpolation holds about 30 values per token and a response about 12 per key, so both are chunked to limit memory.
_TOKENS_AT_ONCE = 1 << 15
_RESPONSE_PARTS = 8
# Message kinds. The highest order's sums use `_SUMS`, and each lower order uses the next integer.
(
    _ROWS,
    _VOCABULARY,
    _CODES,
    _SIGNATURES,
    _ASKED,
    _SEEN,
    _SHAPES,
    _COPIES,
    _WEIGHTS,
    _OWNED,
    _SUMS,
) = range(11)
_BLOCK_SCHEMA = (
    f"{BUNDLE_SCHEMA}, task long, size long, tokens long, pieces long, signatures long"
)


@dataclass(frozen=True)
class SortedHashArray:
    """64-bit hashes in ascending order, with named numeric columns aligned to them."""

    hashes: np.ndarray
    values: dict[str, np.ndarray]

    @classmethod
    def of_sums(
        cls, hashes: np.ndarray, amounts: pa.Table
    ) -> tuple["SortedHashArray", np.ndarray]:
        """Group by hash. Return each hash's rounded column sums and `first` row, and each input row's group index."""
        hashes, first_indices, inverse = distinct(hashes)
        inverse = inverse.astype(np.intp)
        sums = {
            name: _round_weights(np.bincount(inverse, amounts[name].to_numpy()))
            for name in amounts.column_names
        }
        return (
            cls(
                hashes,
                {
                    "first": first_indices,
                    **{
                        name: _downcast_to_int32(values)
                        for name, values in sums.items()
                    },
                },
            ),
            inverse,
        )

    def at(self, indices: np.ndarray) -> dict[str, np.ndarray]:
        return {name: values.take(indices) for name, values in self.values.items()}


class ScoredBlock(NamedTuple):
    """A block of rows with their words and two natural-log perplexities per row. End of text counts as a token.

    Shape perplexity uses unigram shape frequencies. It is high for texts with unusual word shapes, such as lists and
    decorated keywords, regardless of how predictable the words are in context.
    """

    rows: pa.Table
    words: TokenizedTexts
    hashes: np.ndarray
    log_perplexity: np.ndarray
    log_shape_perplexity: np.ndarray


def map_scored(
    texts: DataFrame,
    func: Callable[[ScoredBlock], pa.Table],
    schema: str,
    training: DataFrame | None = None,
    order: int = DEFAULT_ORDER,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score the `text` column and apply `func` to each scored block, returning rows that match `schema`.

    The model is trained on the `text` column of `training`, which defaults to `texts`. With no training text, all
    shapes are equally likely. `shard_bytes` sets the amount of text per shard and does not affect the scores.
    """
    if order < 1:
        raise ValueError("A model has an order of at least 1")
    spark = texts.sparkSession
    split_blocks = partial(_split_into_blocks, shard_bytes // _BLOCKS_PER_SHARD)
    blocks_df = split_blocks(texts, is_counted=training is None, is_scored=True)
    if training is not None:
        blocks_df = blocks_df.union(
            split_blocks(training.select("text"), is_counted=True, is_scored=False)
        )

    with releasing_shuffles(spark), closing(ScratchTables(spark)) as tables:
        corpus = _Corpus(tables, blocks_df, shard_bytes, fan_out)
        corpus.ask(_count_signatures, _COPIES, corpus.extent.signatures)
        corpus.update(_compute_block_weights, _COPIES)
        shapes = _build_shape_levels(
            unpack_messages(corpus.blocks(), _SHAPES, "key long, weight double")
        )
        discount_tables = []
        for kind, length in enumerate(range(order, 0, -1), _SUMS):
            build_request = (
                partial(_count_continuations, order, length)
                if discount_tables
                else partial(_count_ngrams, order)
            )
            num_keys = corpus.extent.tokens if length > 1 else corpus.extent.pieces
            counts_of_counts, total = _compute_counts_of_counts(
                corpus.ask(build_request, kind, num_keys)
            )
            discount_tables.append(_build_discount_table(counts_of_counts))
            if length > 1:
                corpus.update(partial(_attach_owned_counts, order, length), kind)
        backoff_mass = counts_of_counts @ discount_tables[-1].take(
            range(len(counts_of_counts)), mode="clip"
        )
        score_block = partial(
            _score_block, func, shapes, discount_tables, total, backoff_mass
        )
        return reduce(
            DataFrame.union,
            map(
                checkpoint,
                corpus.consume(score_block, range(_SUMS, _SUMS + order), schema),
            ),
        )


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the numbers of n-grams seen 1 to 4 times.

    Falls back to half the count when the data is too sparse or irregular to give a discount between zero and the count.
    """
    counts_of_counts = (n1, n2, n3, n4)
    estimates = [
        (
            r
            - (r + 1)
            * n1
            / (n1 + 2 * n2)
            * counts_of_counts[r]
            / counts_of_counts[r - 1]
            if all(counts_of_counts)
            else 0
        )
        for r in (1, 2, 3)
    ]
    return [
        estimate if 0 < estimate < r else r / 2
        for r, estimate in enumerate(estimates, 1)
    ]


def compute_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Return the 1-based shape ID of each word."""
    first_classes = _BYTE_CLASSES[words.data[words.bounds[:-1]]]
    last_classes = _BYTE_CLASSES[words.data[words.bounds[1:] - 2]]
    length_classes = np.minimum(
        (np.diff(words.bounds) - 2) // 4, _NUM_LENGTH_CLASSES - 1
    )
    return (
        1
        + (first_classes * _NUM_BYTE_CLASSES + last_classes) * _NUM_LENGTH_CLASSES
        + length_classes
    )


class _Level(NamedTuple):
    """One order's n-gram `counts`, context `total`, backoff mass per context (`freed`) and discount table (`taken`)."""

    counts: np.ndarray
    total: np.ndarray
    freed: np.ndarray
    taken: np.ndarray


class _Block:
    """A block's texts as one token stream, each padded with enough boundary tokens to end it and start the next."""

    def __init__(self, source: Inbox | pa.Table, order: int = DEFAULT_ORDER):
        if isinstance(source, Inbox):
            self.parcels = [
                message
                for kind in (_ROWS, _VOCABULARY, _CODES)
                for message in source.unopened(kind)
            ]
            rows, *encoded = (
                decode(message["payload"][0].as_buffer()) for message in self.parcels
            )
        else:
            rows, encoded = source, []
        self.is_counted = rows["_counted"][0].as_py()
        self.is_scored = rows["_scored"][0].as_py()
        if encoded:
            vocabulary = encoded[0]["piece"].combine_chunks()
            codes = encoded[1]["code"].to_numpy()
            self.texts = CodedTexts(
                vocabulary,
                codes,
                rows["_pieces"].to_numpy(),
                rows["text"].combine_chunks(),
            )
        else:
            self.texts = CodedTexts.of(rows["text"].combine_chunks())
            rows = _replace_text(rows, self.texts.leading).append_column(
                "_pieces", pa.array(self.texts.counts)
            )
        self._rows, self.hashes = rows, self.texts.hashes()
        padding = max(order - 1, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.texts.counts + padding)])
        self.is_word = np.ones(self.starts[-1], bool)
        self.is_word[np.add.outer(self.starts[1:], np.arange(-padding, 0))] = False
        self.is_token = self.is_word.copy()
        self.is_token[self.starts[1:] - padding] = True

    @cached_property
    def rows(self) -> pa.Table:
        return _replace_text(self._rows, self.texts.decoded()).drop_columns(
            ["_counted", "_scored", "_pieces"]
        )

    @cached_property
    def words(self) -> TokenizedTexts:
        return TokenizedTexts(self.rows["text"].combine_chunks())

    def packed(self, address: int) -> list[pa.RecordBatch]:
        """Serialize the block with dictionary-encoded texts. The `text` column keeps only leading whitespace."""
        return [
            pack_message(address, self._rows, _ROWS),
            pack_message(
                address,
                pa.table({"piece": self.texts.vocabulary}),
                _VOCABULARY,
                bytewise=True,
            ),
            pack_message(
                address, pa.table({"code": self.texts.codes}), _CODES, bytewise=True
            ),
        ]

    def signatures(self) -> pa.Table:
        """Return one row per MinHash signature, for texts that have any. Near duplicates share most signatures."""
        text_indices, signatures = self.words.min_hashes(
            self.hashes, _DUPLICATE_WINDOW, _DUPLICATE_SIGNATURES
        )
        # MinHash values are skewed toward zero, so rehash them to distribute them evenly across shards.
        return pa.table(
            {
                "text": np.repeat(text_indices, _DUPLICATE_SIGNATURES),
                "key": chain(signatures.ravel(), np.uint64(1)),
            }
        )

    def gram_hashes(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        keys = stream = self._stream(self.hashes)
        for _ in range(1, length):
            keys = np.roll(keys, 1)
            keys *= _NGRAM_HASH_BASE
            keys += stream
        return keys

    def grams(
        self, length: int, hash_range: range = FULL_HASH_RANGE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray | slice]:
        """Return the sorted distinct n-gram hashes in `hash_range`, their inverse indices, and the end positions."""
        keys = self.gram_hashes(length)
        positions = slice(None)
        if hash_range != FULL_HASH_RANGE:
            positions = np.flatnonzero(
                (keys >= hash_range[0]) & (keys <= hash_range[-1])
            )
        keys, _, inverse = distinct(keys[positions])
        return keys, inverse, positions

    def shape_trigrams(self) -> np.ndarray:
        stream = self._stream(
            compute_word_shapes(TokenizedTexts(self.texts.vocabulary)).take(
                self.texts.codes
            )
        )
        return sum(np.roll(stream, lag) * NUM_SHAPES**lag for lag in range(3))

    def per_token(self, weights: np.ndarray) -> np.ndarray:
        return np.repeat(weights, np.diff(self.starts)) * self.is_token

    def log_perplexities(self, probabilities: np.ndarray) -> np.ndarray:
        return -segment_sums(
            np.log(np.where(self.is_token, probabilities, 1)), self.starts
        ) / (self.texts.counts + 1)

    def _stream(self, values: np.ndarray) -> np.ndarray:
        stream = np.full(self.starts[-1], BOUNDARY_TOKEN, values.dtype)
        stream[self.is_word] = values
        return stream


class _Corpus:
    """Manages the stored blocks and the shards' responses to their requests."""

    def __init__(
        self,
        tables: ScratchTables,
        blocks_df: DataFrame,
        shard_bytes: int,
        fan_out: int,
    ):
        self._tables = tables
        self._name = "cut"
        self._fan_out = fan_out
        self._cores = blocks_df.sparkSession.sparkContext.defaultParallelism
        tables.append(self._name, blocks_df, by="address + task")
        stats = {
            name: F.sum(name) for name in ("size", "tokens", "pieces", "signatures")
        }
        stats |= {"tasks": F.max("task") + 1, "per_task": F.max("address") + 1}
        clamped_stats = (
            greatest(stat, lit(1)).alias(name) for name, stat in stats.items()
        )
        self.extent = tables.read(self._name, _BLOCK_SCHEMA).agg(*clamped_stats).first()
        # With this stride between a task's blocks, `address % PARTS` equals the block's storage partition.
        self._step = math.ceil((self.extent.tasks - 1) / PARTS) * PARTS + 1
        self._homes = Exchange(
            self._step * self.extent.per_task, fan_out, bytewise=True
        )
        self._shards = math.ceil(self.extent.size / shard_bytes)
        self._waves = min(math.ceil(self._shards / _SHARDS_PER_WAVE), PARTS)

    def blocks(self, parts: Sequence[int] = range(PARTS)) -> DataFrame:
        """Read the blocks in the given storage partitions as messages. Each block's messages are contiguous."""
        is_initial = self._name == "cut"
        address = col("address")
        if is_initial:
            address = (address * self._step + col("task")).cast("int").alias("address")
        return self._tables.read(
            self._name, _BLOCK_SCHEMA if is_initial else BUNDLE_SCHEMA, parts
        ).select(address, inline("parcels"))

    def ask(self, build_request: Callable, kind: int, keys: int) -> DataFrame:
        """Aggregate the blocks' requests by shard and store the responses as `kind`. `keys` estimates the key count."""
        keys_per_token = keys / self.extent.tokens
        num_waves = min(math.ceil(self._waves * keys_per_token), _REQUEST_WAVES)
        shards_per_wave = max(
            math.ceil(self._shards * keys_per_token / num_waves), self._cores
        )
        shard_exchange = Exchange(
            num_waves * shards_per_wave, self._fan_out, bytewise=True
        )
        blocks_df = self.blocks()
        respond = partial(
            _run_and_release_memory, partial(_answer_requests, self._homes, kind)
        )
        for hash_range in split_hash_ranges(num_waves):
            requests_df = blocks_df.mapInArrow(
                partial(
                    _send_requests, shard_exchange, partial(build_request, hash_range)
                ),
                MESSAGE_SCHEMA,
            )
            self._tables.append(
                f"answers-{kind}",
                shard_exchange.receive(
                    requests_df, respond, f"{MESSAGE_SCHEMA}, part int"
                ),
                by="part",
            )
        return self._tables.read(f"answers-{kind}", MESSAGE_SCHEMA)

    def update(
        self, func: Callable[[Inbox], Iterator[pa.RecordBatch]], kind: int
    ) -> None:
        """Replace each block with the bundle that `func` builds from the block and its responses of `kind`."""
        for bundles_df in self.consume(func, [kind], BUNDLE_SCHEMA):
            self._tables.append(f"blocks-{kind}", bundles_df)
        self._name = f"blocks-{kind}"

    def consume(
        self, func: Callable, kinds: Sequence[int], schema: str
    ) -> Iterator[DataFrame]:
        """Apply `func` to the blocks and their responses, yielding one DataFrame per wave.

        Materialize each DataFrame before advancing the iterator, which deletes that wave's blocks.
        """
        for wave in range(self._waves):
            parts = range(wave, PARTS, self._waves)
            response_dfs = (
                _filter_by_kind(
                    self._tables.read(f"answers-{kind}", MESSAGE_SCHEMA, parts), kind
                )
                for kind in kinds
            )
            messages_df = reduce(DataFrame.union, response_dfs).coalesce(
                max(self._shards // self._waves, self._cores)
            )
            yield self._homes.receive(
                messages_df,
                partial(_run_and_release_memory, func),
                schema,
                self.blocks(parts),
            )
            self._tables.release(self._name, parts)


def _split_into_blocks(
    block_bytes: int, texts: DataFrame, is_counted: bool, is_scored: bool
) -> DataFrame:
    """Return one bundle per block of rows, numbered within its `task`, with its text `size` and other statistics."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            pa.table(batch) for batch in iter_chunks(batches, block_bytes // 8 + 1)
        )
        for block_index, rows in enumerate(coalesce_tables(tables, block_bytes)):
            rows = rows.append_column("_counted", pa.repeat(is_counted, len(rows)))
            block = _Block(
                rows.append_column("_scored", pa.repeat(is_scored, len(rows)))
            )
            signatures = block.signatures()
            bundle = bundle_messages(
                *block.packed(block_index),
                pack_message(block_index, signatures, _SIGNATURES, bytewise=True),
            )
            stats = {
                "task": TaskContext.get().partitionId(),
                "size": rows["text"].nbytes,
                "tokens": len(block.is_word),
                "pieces": len(block.texts.vocabulary),
                "signatures": len(signatures),
            }
            for name, value in stats.items():
                bundle = bundle.append_column(name, pa.array([value]))
            yield bundle

    return texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)


def _replace_text(rows: pa.Table, texts: pa.Array) -> pa.Table:
    return rows.set_column(rows.column_names.index("text"), "text", texts)


def _filter_by_kind(parcels: DataFrame, kind: int) -> DataFrame:
    return parcels.where(col("kind") == kind)


def _run_and_release_memory(func: Callable, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Run `func`, then release Arrow's unused memory: workers outlive tasks, and NumPy cannot use Arrow's pool."""
    yield from func(inbox)
    pa.default_memory_pool().release_unused()


def _send_requests(
    shard_exchange: Exchange,
    build_request: Callable[[Inbox], dict[str, np.ndarray]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for inbox in iter_inboxes(batches):
        request = build_request(inbox)
        block_ids = np.full(len(request["key"]), inbox.shard, np.int32)
        if len(block_ids):
            yield shard_exchange.pack(
                pa.table({"block": block_ids, **request}),
                shard_exchange.shard_of(request["key"]),
                _ASKED,
            )
    pa.default_memory_pool().release_unused()


def _answer_requests(
    block_exchange: Exchange, kind: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Send each block the sums for its keys. The block flagged `first` owns a key and counts it one order lower."""
    requests = _sort_by_sender(inbox.read(_ASKED), "block")
    block_ids = requests["block"].to_numpy()
    aggregated, inverse = SortedHashArray.of_sums(
        requests["key"].to_numpy(), requests.drop_columns(["key", "block"])
    )
    del requests
    pa.default_memory_pool().release_unused()
    counts = aggregated.values["count"]
    capped_counts = np.minimum(counts, 5)
    histogram = {
        "times": range(6),
        "grams": np.bincount(capped_counts, None, 6),
        "total": np.bincount(capped_counts, counts, 6),
    }
    yield _with_part_column(
        pack_message(inbox.shard, pa.table(histogram), _SEEN), inbox.shard % PARTS
    )
    chunk_starts = np.unique(
        np.searchsorted(
            block_ids, block_ids[:: math.ceil(len(block_ids) / _RESPONSE_PARTS)]
        )
    )
    for start, end in pairwise([*chunk_starts, len(block_ids)]):
        sums = aggregated.at(inverse[start:end])
        sums |= {
            "first": sums["first"] == np.arange(start, end),
            "shard": np.full(end - start, inbox.shard, np.int32),
        }
        yield from _pack_by_part(
            block_exchange, pa.table(sums), block_ids[start:end], kind
        )


def _pack_by_part(
    block_exchange: Exchange, sums: pa.Table, block_ids: np.ndarray, kind: int
) -> Iterator[pa.RecordBatch]:
    """Pack messages tagged with their blocks' `part`. A relayed message serves many blocks, which must share a wave."""
    if block_exchange.shards <= block_exchange.fan_out:
        messages = block_exchange.pack(sums, block_ids, kind)
        yield _with_part_column(messages, messages["address"].to_numpy() % PARTS)
        return
    parts = block_ids % PARTS
    for part in np.unique(parts):
        yield _with_part_column(
            block_exchange.pack(
                sums.filter(parts == part), block_ids[parts == part], kind
            ),
            part,
        )


def _with_part_column(
    parcels: pa.RecordBatch, part: int | np.ndarray
) -> pa.RecordBatch:
    return parcels.append_column(
        "part", pa.array(np.full(len(parcels), part, np.int32))
    )


def _read_response_sums(inbox: Inbox, kind: int) -> dict[str, np.ndarray]:
    """Read a block's responses in key order. Relies on shards being hash ranges that respond in request order."""
    table = _sort_by_sender(inbox.read(kind), "shard")
    return {
        name: table[name].to_numpy() for name in table.column_names if name != "shard"
    }


def _sort_by_sender(tables: Iterator[pa.Table], sender_col: str) -> pa.Table:
    """Concatenate and stable-sort by `sender_col`. Only relayed messages mix senders and need a row-level sort."""
    sorted_tables = sorted(tables, key=lambda message: message[sender_col][0].as_py())
    table = pa.concat_tables(sorted_tables, promote_options="permissive")
    senders = table[sender_col].to_numpy()
    return (
        table.take(np.argsort(senders, kind="stable"))
        if (senders[1:] < senders[:-1]).any()
        else table
    )


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    """Cast to int32, which is faster to serialize, if the values fit. Otherwise cast to int64."""
    return values.astype(
        np.int32
        if max(values.max(initial=0), -values.min(initial=0)) < 1 << 31
        else np.int64
    )


def _round_weights(weights: np.ndarray) -> np.ndarray:
    """Round half up. Exact halves are common, so an epsilon keeps the result independent of summation order."""
    return np.floor(weights + 0.500001).astype(np.int64)


def _count_signatures(hash_range: range, inbox: Inbox) -> dict[str, np.ndarray]:
    [rows], [signatures] = inbox.read(_ROWS), inbox.read(_SIGNATURES)
    keys = signatures["key"].to_numpy()
    keys, counts = np.unique(
        keys[(keys >= hash_range[0]) & (keys <= hash_range[-1])], return_counts=True
    )
    return {"key": keys, "count": rows["_counted"][0].as_py() * counts}


def _compute_block_weights(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    """Attach text and shape weights to the block. A text's weight is 1/n for its second-highest signature count n."""
    block = _Block(inbox)
    [signatures], weights = inbox.read(_SIGNATURES), np.full(
        len(block.texts.counts), float(block.is_counted)
    )
    if block.is_counted and len(signatures):
        signature_counts = _read_response_sums(inbox, _COPIES)["count"][
            distinct(signatures["key"].to_numpy())[2]
        ]
        text_indices = signatures["text"].to_numpy()[::_DUPLICATE_SIGNATURES]
        weights[text_indices] /= np.sort(
            signature_counts.reshape(-1, _DUPLICATE_SIGNATURES)
        )[:, -2]
    shape_weights = pa.table(
        {"key": block.shape_trigrams(), "weight": block.per_token(weights)}
    )
    yield bundle_messages(
        *block.parcels,
        pack_message(inbox.shard, sum_by_key([shape_weights], "key")[0], _SHAPES),
        pack_message(inbox.shard, pa.table({"weight": weights}), _WEIGHTS),
    )


def _count_ngrams(order: int, hash_range: range, inbox: Inbox) -> dict[str, np.ndarray]:
    block = _Block(inbox, order)
    [weights], (keys, inverse, positions) = inbox.read(_WEIGHTS), block.grams(
        order, hash_range
    )
    return {
        "key": keys,
        "count": np.bincount(
            inverse, block.per_token(weights["weight"].to_numpy())[positions]
        ),
    }


def _attach_owned_counts(
    order: int, length: int, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Attach the counts of the n-grams the block owns (flagged `first`), each stored at one of its end positions."""
    block = _Block(inbox, order)
    sums = _read_response_sums(inbox, _SUMS + order - length)
    end_positions = distinct(block.gram_hashes(length))[1]
    owned_counts = np.zeros(len(block.is_word), sums["count"].dtype)
    owned_counts[end_positions] = sums["count"] * sums["first"]
    yield bundle_messages(
        *block.parcels,
        pack_message(
            inbox.shard, pa.table({"count": owned_counts}), _OWNED, bytewise=True
        ),
    )


def _count_continuations(
    order: int, length: int, hash_range: range, inbox: Inbox
) -> dict[str, np.ndarray]:
    """Compute each lower-order n-gram's continuation count (distinct preceding tokens) and its statistics as a context.

    N-grams at the start of a text are preceded only by padding, so they keep their raw counts.

    The statistics are encoded as small integers so that they pack compactly. An n-gram has about as many distinct
    successors as predecessors, so only the difference is sent, as `surplus`. `twice` and `thrice` count the successors
    seen at least two and three times, and `rest` sums the counts in excess of three.
    """
    block = _Block(inbox, order)
    [higher_order], (keys, inverse, positions) = inbox.read(_OWNED), block.grams(
        length, hash_range
    )
    predecessor_counts = higher_order["count"].to_numpy()[positions]
    successor_counts = np.roll(higher_order["count"].to_numpy(), -1)[positions]
    at_start = (length > 1) & ~np.roll(block.is_word, length - 1)[positions]
    continuation_counts = np.where(at_start, predecessor_counts, predecessor_counts > 0)
    stats = {
        "count": continuation_counts,
        "surplus": (successor_counts > 0) - continuation_counts,
        "twice": successor_counts > 1,
        "thrice": successor_counts > 2,
        "rest": np.maximum(successor_counts - 3, 0),
    }
    inverse = inverse.astype(np.intp)
    return {
        "key": keys,
        **{
            name: _downcast_to_int32(np.bincount(inverse, values))
            for name, values in stats.items()
        },
    }


def _compute_context_totals(
    sums: dict[str, np.ndarray], taken: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and backoff mass from the aggregated output of `_count_continuations`."""
    n1_plus = sums["count"].astype(np.int64) + sums["surplus"]
    n2_plus = sums["twice"]
    n3_plus = sums["thrice"]
    backoff_mass = (
        taken[1] * (n1_plus - n2_plus)
        + taken[2] * (n2_plus - n3_plus)
        + taken[3] * n3_plus
    )
    return n1_plus + n2_plus + n3_plus + sums["rest"], backoff_mass


def _compute_counts_of_counts(responses_df: DataFrame) -> tuple[np.ndarray, float]:
    """Return the number of n-grams with each count from 0 to 4 and with 5 or more, and the sum of all counts."""
    histogram_df = (
        unpack_messages(responses_df, _SEEN, "times long, grams long, total double")
        .groupBy("times")
        .sum("grams", "total")
    )
    capped_counts, num_ngrams, totals = (
        column.to_numpy() for column in histogram_df.toArrow().columns
    )
    return np.bincount(capped_counts, num_ngrams, 6), totals.sum()


def _build_discount_table(counts_of_counts: np.ndarray) -> np.ndarray:
    return np.array([0.0, *discounts(*counts_of_counts[1:5])])


def _build_shape_levels(weights_df: DataFrame) -> list[_Level]:
    """Build the shape trigram, bigram and unigram levels, indexed by shape IDs read as base-`NUM_SHAPES` digits."""
    keys, sums = (
        column.to_numpy()
        for column in weights_df.groupBy("key").sum("weight").toArrow().columns
    )
    trigrams = _round_weights(np.bincount(keys, sums, NUM_SHAPES**3)).reshape(
        NUM_SHAPES, NUM_SHAPES, NUM_SHAPES
    )
    bigrams = np.count_nonzero(trigrams, axis=0)
    bigrams[BOUNDARY_TOKEN] = trigrams[:, BOUNDARY_TOKEN].sum(axis=0)
    levels = []
    for counts in (
        trigrams.reshape(-1, NUM_SHAPES),
        bigrams,
        np.count_nonzero(bigrams, axis=0, keepdims=True),
    ):
        discount_table = _build_discount_table(
            np.bincount(np.minimum(counts.ravel(), 5), None, 6)
        )
        compact_counts = counts.ravel().astype(np.min_scalar_type(counts.max()))
        levels.append(
            _Level(
                compact_counts,
                counts.sum(axis=1),
                discount_table.take(counts, mode="clip").sum(axis=1),
                discount_table,
            )
        )
    return levels


def _iter_interpolation_terms(
    levels: Iterator[_Level], at_start: Sequence[np.ndarray], is_counted: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's discounted probability and backoff weight, from the highest order to the lowest.

    If `is_counted`, the token's own occurrence is left out. This affects the next lower order only if it was the
    n-gram's sole occurrence, or if the shorter n-gram is at the start of a text (`at_start`).
    """
    leave_out = is_counted
    for (counts, total, backoff_mass, discount_table), uses_raw_counts in zip(
        levels, [*at_start, False, False]
    ):
        leave_out = leave_out & (counts > 0)
        adjusted_counts = counts - leave_out
        total = total - leave_out
        discount = discount_table.take(adjusted_counts, mode="clip")
        backoff_mass = (
            backoff_mass - discount_table.take(counts, mode="clip") + discount
        )
        yield (adjusted_counts - discount) / np.maximum(total, 1), np.where(
            total > 0, backoff_mass / np.maximum(total, 1), 1
        )
        leave_out = leave_out & ((adjusted_counts == 0) | uses_raw_counts)


def _compute_shape_probabilities(
    block: _Block, shapes: list[_Level]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram probability and the add-one smoothed unigram probability of the shape at each position."""
    encoded = pc.dictionary_encode(block.shape_trigrams())
    keys = encoded.dictionary.to_numpy()
    inverse = encoded.indices.to_numpy()

    def lookup_level(
        counts: np.ndarray,
        total: np.ndarray,
        backoff_mass: np.ndarray,
        taken: np.ndarray,
    ) -> _Level:
        indices = keys % len(counts)
        return _Level(
            counts[indices].astype(np.int64),
            total[indices // NUM_SHAPES],
            backoff_mass[indices // NUM_SHAPES],
            taken,
        )

    probability = 0
    remaining_mass = 1
    at_start = [keys // NUM_SHAPES % NUM_SHAPES == BOUNDARY_TOKEN]
    for discounted_prob, backoff_weight in _iter_interpolation_terms(
        (lookup_level(*level) for level in shapes), at_start, block.is_counted
    ):
        probability = probability + remaining_mass * discounted_prob
        remaining_mass = remaining_mass * backoff_weight
    frequencies = shapes[0].counts.reshape(-1, NUM_SHAPES).sum(axis=0) + 1
    return (probability + remaining_mass / NUM_SHAPES)[inverse], (
        frequencies / frequencies.sum()
    )[keys % NUM_SHAPES][inverse]


def _make_level_lookup(
    block: _Block,
    inbox: Inbox,
    taken: list[np.ndarray],
    total: float,
    backoff_mass: float,
) -> Callable[[np.ndarray], Iterator[_Level]]:
    """Return a function that yields the levels at given positions in the block's token stream, highest order first."""
    order = len(taken)
    ngram_indices = [block.grams(order - depth)[1] for depth in range(order)]
    counts = [_read_response_sums(inbox, _SUMS)["count"]]
    contexts = []
    for depth in range(1, order):
        sums = _read_response_sums(inbox, _SUMS + depth)
        counts.append(sums["count"])
        contexts.append(_compute_context_totals(sums, taken[depth - 1]))
    pa.default_memory_pool().release_unused()

    def lookup_levels(positions: np.ndarray) -> Iterator[_Level]:
        for depth, context in enumerate(contexts):
            context_indices = ngram_indices[depth + 1][positions - 1]
            yield _Level(
                counts[depth][ngram_indices[depth][positions]],
                *(stat[context_indices] for stat in context),
                taken[depth],
            )
        yield _Level(
            counts[-1][ngram_indices[-1][positions]], total, backoff_mass, taken[-1]
        )

    return lookup_levels


def _compute_log_perplexities(
    block: _Block,
    order: int,
    shapes: list[_Level],
    lookup_levels: Callable[[np.ndarray], Iterator[_Level]],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the `log_perplexity` and `log_shape_perplexity` fields of a `ScoredBlock`."""
    shape_trigram_probs, shape_unigram_probs = _compute_shape_probabilities(
        block, shapes
    )
    probabilities = np.empty(len(block.is_word))
    for start in range(0, len(probabilities), _TOKENS_AT_ONCE):
        positions = np.arange(start, min(start + _TOKENS_AT_ONCE, len(probabilities)))
        probability = 0
        remaining_mass = 1
        at_start = [~block.is_word[positions - lag] for lag in range(order - 2, 0, -1)]
        for discounted_prob, backoff_weight in _iter_interpolation_terms(
            lookup_levels(positions), at_start, block.is_counted
        ):
            probability = probability + remaining_mass * discounted_prob
            remaining_mass = remaining_mass * backoff_weight
        probabilities[positions] = probability + remaining_mass * shape_trigram_probs[
            positions
        ] * ((discounted_prob == 0) | ~block.is_word[positions])
    return block.log_perplexities(probabilities), block.log_perplexities(
        shape_unigram_probs
    )


def _score_block(
    func: Callable,
    shapes: list[_Level],
    taken: list[np.ndarray],
    total: float,
    backoff_mass: float,
    inbox: Inbox,
) -> list[pa.RecordBatch]:
    order = len(taken)
    block = _Block(inbox, order)
    if not block.is_scored:
        return []
    log_perplexities = _compute_log_perplexities(
        block,
        order,
        shapes,
        _make_level_lookup(block, inbox, taken, total, backoff_mass),
    )
    return func(
        ScoredBlock(block.rows, block.words, block.hashes, *log_perplexities)
    ).to_batches()
