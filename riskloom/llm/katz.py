"""A Katz backoff language model (Katz, 1987) whose tables stay partitioned, so it scales with the corpus.

    P(w | h) = d(c) * c / c(h)                               if h w was seen c times
             = backoff(h) * P(w | h without its first word)  otherwise

d(c) is the Good-Turing discount. backoff(h) is the probability mass freed by discounting in h, divided by the mass that
the lower order assigns to words never seen after h, so every distribution sums to exactly one. The mass freed from the
unigrams goes to the unknown word. No n-grams are pruned. Tokens are the words, with A-Z lowercased, plus one
end-of-text token per text.

During scoring, each token is shuffled to the shard of its n-gram. If the n-gram is unseen, the backoff weight is
applied and the token is forwarded to the next lower order, with the first word of its n-gram dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, octet_length, zeroifnull

from riskloom.llm.frames import doc_id, releasing_shuffles, ensure_parallelism, text
from riskloom.llm.hashing import chain
from riskloom.llm.ngram_tables import (
    NgramPartitioning,
    get_contexts,
    extract_ngrams,
    lookup_indices,
    get_suffixes,
)
from riskloom.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    coalesce_tables,
    iter_inboxes,
    pack_message,
    sum_by_key,
    unpack_messages,
)
from riskloom.llm.texts import hash_strings, iter_chunks
from riskloom.runtime import checkpoint

DEFAULT_ORDER = 2
MAX_DISCOUNTED_COUNT = 5
SHARD_BYTES = 12 << 20

_CHUNK_BYTES = 6 << 20
_LOOKUP_BATCH_BYTES = 24 << 20
# Hot n-grams are replicated to every task. These limits cap them at 32 MB per order.
_MAX_HOT_NGRAMS = 1 << 18
_MAX_HOT_NGRAM_BYTES = 128
_COUNTS, _BACKOFFS, _CONTEXTS, _HOT, _GRAMS, _SUMS = range(6)
_COUNT_OF_COUNTS_COLUMNS = [
    f"seen_{freq}" for freq in range(1, MAX_DISCOUNTED_COUNT + 2)
]
_CONTEXT_SUMS_SCHEMA = ", ".join(
    [
        "context binary",
        "count long",
        "lower double",
        *(f"{name} long" for name in _COUNT_OF_COUNTS_COLUMNS),
    ]
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def compute_good_turing_discounts(count_of_counts: list[int]) -> np.ndarray:
    """Return discounts indexed by count, given how many n-grams occur once, twice and so on. The last discount is 1.

    Duplicates in a corpus can skew the count-of-counts enough to push a discount outside (0, 1]. The range of
    discounted counts is then reduced until all discounts are valid. If no range works, singletons get a 0.5 discount.
    """
    for cutoff in range(len(count_of_counts) - 1, 1, -1):
        if (
            all(count_of_counts[: cutoff + 1])
            and (
                correction := (cutoff + 1)
                * count_of_counts[cutoff]
                / count_of_counts[0]
            )
            < 1
        ):
            discounts = [
                (
                    (r + 1) * count_of_counts[r] / (r * count_of_counts[r - 1])
                    - correction
                )
                / (1 - correction)
                for r in range(1, cutoff + 1)
            ]
            if all(0 < discount <= 1 for discount in discounts):
                return np.array([1.0, *discounts, 1.0])
    return np.array([1.0, 0.5, 1.0])


@dataclass(frozen=True)
class _Level:
    """State for one n-gram order that is replicated to every task: partitioning, discounts and hot entries."""

    partitioning: NgramPartitioning
    discounts: np.ndarray
    hot_counts: pa.Table
    hot_backoffs: pa.Table


class _Shard:
    """One shard of the count and backoff tables for a single n-gram order."""

    def __init__(self, level: _Level, inbox: Inbox):
        self._level = level
        self._counts = pa.concat_tables([level.hot_counts, *inbox.read(_COUNTS)])
        self._backoffs = pa.concat_tables([level.hot_backoffs, *inbox.read(_BACKOFFS)])

    def look_up(self, ngrams: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per n-gram, a seen flag, its probability (or backoff weight if unseen) and its context count."""
        count = np.append(self._counts["count"].to_numpy(), 0)[
            lookup_indices(self._counts["gram"], ngrams)
        ]
        context_indices = lookup_indices(
            self._backoffs["context"],
            get_contexts(ngrams, self._level.partitioning.order),
        )
        context_count, total, backoff = (
            np.append(self._backoffs[name].to_numpy(), default)[context_indices]
            for name, default in (("count", 0), ("total", 1), ("backoff", 1.0))
        )
        probability = self._level.discounts.take(count, mode="clip") * count / total
        return count > 0, np.where(count > 0, probability, backoff), context_count


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. `tables` holds the sharded counts and backoff weights per order, from 1, in shared storage."""

    levels: tuple[_Level, ...]
    tables: tuple[DataFrame, ...]
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = DEFAULT_ORDER,
        shard_bytes: int = SHARD_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "KatzModel":
        """Fit the model on all rows, including duplicates.

        A null or empty text contributes only an end-of-text token. If there are no rows, every token is unknown.
        `shard_bytes` is the amount of input text per shard and does not affect the fitted model.
        """
        if order < 2:
            raise ValueError("A backoff model has an order of at least 2")
        spark = documents.sparkSession
        texts_df = ensure_parallelism(documents.select(text()))
        corpus_bytes = texts_df.agg(
            zeroifnull(F.sum(octet_length("text") + 1))
        ).first()[0]
        exchange = Exchange(
            max(
                math.ceil(corpus_bytes / shard_bytes),
                2 * spark.sparkContext.defaultParallelism,
            ),
            fan_out,
        )
        # A token takes at least one byte and typically six, so this threshold is about a quarter of a shard's tokens.
        hot_threshold = max(
            corpus_bytes / min(24 * exchange.shards, _MAX_HOT_NGRAMS), 2
        )

        levels, tables = [], []
        with releasing_shuffles(spark):
            for n in range(1, order + 1):
                hot_contexts = {
                    b" " * (n - 1),
                    *(levels[-1].partitioning.hot_grams.to_pylist() if levels else ()),
                }
                partitioning = NgramPartitioning(
                    exchange, n, pa.array(sorted(hot_contexts), pa.binary())
                )
                counts_df = checkpoint(
                    _counted(
                        texts_df,
                        partitioning,
                        hot_threshold,
                        *levels[-1:],
                        *tables[-1:],
                    )
                )
                levels.append(_build_level(counts_df, partitioning))
                backoffs_df = counts_df.where(col("kind") == _CONTEXTS).mapInArrow(
                    partial(_compute_backoff_weights, levels[-1]), MESSAGE_SCHEMA
                )
                tables.append(
                    counts_df.where(col("kind") == _COUNTS).union(
                        checkpoint(backoffs_df)
                    )
                )
        totals = (
            _unpack_counts(tables[0], _COUNTS)
            .agg(zeroifnull(F.sum("count")), F.count("*"))
            .first()
        )
        return cls(tuple(levels), tuple(tables), *totals)

    def counts(self, order: int) -> DataFrame:
        """Return each `gram` of the given order with its `count`.

        Every word is followed by a space. The start and end of a text are represented as empty words.
        """
        return _unpack_counts(self.tables[order - 1], _COUNTS).withColumn(
            "gram", col("gram").cast("string")
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known` (tokens seen in training) and two log10 probabilities per `doc_id`.

        `score` comes from this model, and `base_score` from a unigram baseline with add-one smoothing. A null or empty
        text is scored as a single end-of-text token. Rows with the same id, including a null id, are aggregated as one
        document. Empty input returns no rows.
        """
        top_partitioning = self.levels[-1].partitioning
        tokens_df = ensure_parallelism(documents.select(doc_id(), text())).mapInArrow(
            partial(_emit_tokens, top_partitioning), MESSAGE_SCHEMA
        )
        return top_partitioning.exchange.receive(
            self._evaluate(tokens_df, top_partitioning.order),
            _sum_by_document,
            _SCORES_SCHEMA,
        )

    def perplexity(self, documents: DataFrame) -> DataFrame:
        """Return the output of `score` plus a per-token `perplexity`, which is comparable across text lengths.

        The unknown word represents all unseen words combined, which would make garbled text look likely. Its
        probability mass is therefore divided evenly among the unseen words. Their number is estimated with the Chao
        estimator, from the number of words seen once and twice.
        """
        singletons, doubletons = (
            self.counts(1)
            .agg(*(count_if(col("count") == freq) for freq in (1, 2)))
            .first()
        )
        num_unseen_words = 1 + singletons * (singletons - 1) / (2 * (doubletons + 1))
        adjusted_score = col("score") - (col("n_tokens") - col("n_known")) * math.log10(
            num_unseen_words
        )
        return self.score(documents).withColumn(
            "perplexity", F.pow(10.0, -adjusted_score / col("n_tokens"))
        )

    def _evaluate(self, tokens_df: DataFrame, order: int) -> DataFrame:
        if order == 0:
            return tokens_df
        level = self.levels[order - 1]
        lower_partitioning = self.levels[order - 2].partitioning if order > 1 else None
        backoff_step = partial(
            _back_off, level, lower_partitioning, self.tokens + self.vocabulary + 1
        )
        forwarded_df = level.partitioning.exchange.receive(
            tokens_df, backoff_step, MESSAGE_SCHEMA, self.tables[order - 1]
        )
        return self._evaluate(forwarded_df, order - 1)


def _counted(
    texts_df: DataFrame,
    partitioning: NgramPartitioning,
    hot_threshold: float,
    lower_level: _Level | None = None,
    *lower_tables: DataFrame,
) -> DataFrame:
    """Build one order's sharded counts and per-context sums, routing n-grams through `lower_level` first if given."""
    exchange = partitioning.exchange
    ngrams_df = texts_df.mapInArrow(
        partial(_count_ngrams, partitioning, lower_level), MESSAGE_SCHEMA
    )
    if lower_level:
        ngrams_df = exchange.receive(
            ngrams_df,
            partial(_attach_lower_order_probs, partitioning, lower_level),
            MESSAGE_SCHEMA,
            *lower_tables,
        )
    return exchange.receive(
        ngrams_df,
        partial(_build_shard_tables, partitioning.order, hot_threshold),
        MESSAGE_SCHEMA,
    )


def _count_ngrams(
    partitioning: NgramPartitioning,
    lower_level: _Level | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _CHUNK_BYTES):
        ngrams, counts = pc.value_counts(
            extract_ngrams(batch["text"], partitioning.order)[0]
        ).flatten()
        if lower_level:
            shards = lower_level.partitioning.shards(
                get_suffixes(ngrams, partitioning.order), hash_strings(ngrams)
            )
        else:
            shards = partitioning.shards(ngrams)
        yield partitioning.exchange.pack(
            pa.table({"gram": ngrams, "count": counts}), shards, _GRAMS
        )


def _attach_lower_order_probs(
    partitioning: NgramPartitioning, lower_level: _Level, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each n-gram, attach its lower-order probability and route it to its own shard."""
    shard = _Shard(lower_level, inbox)
    for counts in sum_by_key(inbox.read(_GRAMS), "gram"):
        _, lower_probs, _ = shard.look_up(
            get_suffixes(counts["gram"], partitioning.order)
        )
        shards = partitioning.shards(counts["gram"])
        yield partitioning.exchange.pack(
            counts.append_column("lower", [lower_probs]), shards, _GRAMS
        )


def _build_shard_tables(
    order: int, hot_threshold: float, inbox: Inbox
) -> Iterator[pa.RecordBatch]:
    received_tables = inbox.read(_GRAMS)
    for table in (
        sum_by_key(received_tables, "gram")
        if order == 1
        else coalesce_tables(received_tables, math.inf)
    ):
        contexts, count = (
            pc.dictionary_encode(get_contexts(table["gram"], order)),
            table["count"].to_numpy(),
        )
        context_indices, num_contexts = contexts.indices.to_numpy(), len(
            contexts.dictionary
        )
        sums = {
            "context": contexts.dictionary,
            "count": np.bincount(context_indices, count).astype(np.int64),
            # Unigrams back off to a distribution that assigns all its mass to the unknown word.
            "lower": (
                np.bincount(context_indices, table["lower"].to_numpy())
                if order > 1
                else np.zeros(num_contexts)
            ),
            **{
                name: np.bincount(
                    context_indices[count == freq], minlength=num_contexts
                )
                for freq, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, 1)
            },
        }
        counts = table.select(["gram", "count"])
        is_hot = (count >= hot_threshold) & (
            pc.binary_length(table["gram"]).to_numpy() <= _MAX_HOT_NGRAM_BYTES
        )
        # Sort n-grams by context for better compression.
        yield pack_message(
            inbox.shard, counts.take(pc.sort_indices(contexts.indices)), _COUNTS
        )
        yield pack_message(inbox.shard, pa.table(sums), _CONTEXTS)
        yield pack_message(inbox.shard, counts.filter(is_hot), _HOT)


def _unpack_counts(messages_df: DataFrame, kind: int) -> DataFrame:
    return unpack_messages(messages_df, kind, "gram binary, count long")


def _build_level(counts_df: DataFrame, partitioning: NgramPartitioning) -> _Level:
    """Aggregate statistics across all shards to compute the discounts and the backoff weights of hot contexts."""

    def sum_by_hot_context(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = (
            table for inbox in iter_inboxes(batches) for table in inbox.read(_CONTEXTS)
        )
        masked_tables = (
            table.set_column(
                0,
                "context",
                pc.if_else(
                    pc.is_in(table[0], partitioning.hot_contexts), table[0], None
                ),
            )
            for table in tables
        )
        return (
            batch
            for table in sum_by_key(masked_tables, "context")
            for batch in table.to_batches()
        )

    partial_sums_df = counts_df.where(col("kind") == _CONTEXTS).mapInArrow(
        sum_by_hot_context, _CONTEXT_SUMS_SCHEMA
    )
    sums = (
        partial_sums_df.groupBy("context")
        .agg(*(F.sum(name).alias(name) for name in partial_sums_df.columns[1:]))
        .toArrow()
    )
    discounts = compute_good_turing_discounts(
        [pc.sum(sums[name], min_count=0).as_py() for name in _COUNT_OF_COUNTS_COLUMNS]
    )
    hot_counts = _unpack_counts(counts_df, _HOT).toArrow()
    partitioning = replace(partitioning, hot_grams=hot_counts["gram"].combine_chunks())
    return _Level(
        partitioning, discounts, hot_counts, _backoffs(sums.drop_null(), discounts)
    )


def _compute_backoff_weights(
    level: _Level, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for inbox in iter_inboxes(batches):
        for sums in inbox.read(_CONTEXTS):
            non_hot_sums = sums.filter(
                pc.invert(pc.is_in(sums["context"], level.partitioning.hot_contexts))
            )
            yield pack_message(
                inbox.shard, _backoffs(non_hot_sums, level.discounts), _BACKOFFS
            )


def _backoffs(sums: pa.Table, discounts: np.ndarray) -> pa.Table:
    """Compute the backoff weight of each context.

    If all of a context's n-grams are too frequent to discount, add one to its total to reserve mass for unseen words.
    """
    count = sums["count"].to_numpy()
    freed_count = sum(
        (1 - discounts[r]) * r * sums[_COUNT_OF_COUNTS_COLUMNS[r - 1]].to_numpy()
        for r in range(1, len(discounts) - 1)
    )
    total = count + (freed_count == 0)
    lower_unseen_mass = np.maximum(1 - sums["lower"].to_numpy(), np.finfo(float).eps)
    backoff = np.where(freed_count == 0, 1, freed_count) / total / lower_unseen_mass
    return pa.table(
        {"context": sums["context"], "count": count, "total": total, "backoff": backoff}
    )


def _compute_salts(table: pa.Table) -> np.ndarray:
    doc_ids = table["doc_id"].fill_null(0).to_numpy().view(np.uint64)
    return chain(doc_ids, np.uint64(1))


def _emit_tokens(
    top: NgramPartitioning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, _CHUNK_BYTES):
        ngrams, counts = extract_ngrams(batch["text"], top.order)
        doc_ids = batch["doc_id"].take(np.repeat(np.arange(len(batch)), counts))
        tokens = pa.table(
            {"doc_id": doc_ids, "gram": ngrams, "pending": np.ones(len(ngrams), bool)}
        )
        yield top.exchange.pack(
            tokens, top.shards(ngrams, _compute_salts(tokens)), _GRAMS
        )


def _back_off(
    level: _Level,
    lower_partitioning: NgramPartitioning | None,
    base_total: int,
    inbox: Inbox,
) -> Iterator[pa.RecordBatch]:
    """Run one backoff step: add each pending token's log weight to its document's score and forward unseen tokens."""
    order = level.partitioning.order
    exchange = level.partitioning.exchange
    shard, partial_sums = _Shard(level, inbox), []
    for tokens in coalesce_tables(inbox.read(_GRAMS), _LOOKUP_BATCH_BYTES):
        pending = tokens["pending"].to_numpy()
        is_seen, weight, context_count = shard.look_up(tokens["gram"])
        # A text's bigram contexts are its tokens, with the start marker in place of the end marker, so the unigram
        # metrics can be computed at order 2.
        is_bigram = np.full(len(tokens), order == 2, np.int64)
        metrics = {
            "doc_id": tokens["doc_id"],
            "n_tokens": is_bigram,
            "n_known": is_bigram * (context_count > 0),
            "base_score": is_bigram * np.log10((context_count + 1) / base_total),
            "score": pending * np.log10(weight),
        }
        partial_sums += sum_by_key([pa.table(metrics)], "doc_id")
        if lower_partitioning:
            pending = pending & ~is_seen
            tokens = tokens.set_column(2, "pending", [pending]).filter(
                pending | (order > 2)
            )
            tokens = tokens.set_column(1, "gram", get_suffixes(tokens["gram"], order))
            yield exchange.pack(
                tokens,
                lower_partitioning.shards(tokens["gram"], _compute_salts(tokens)),
                _GRAMS,
            )
    for totals in sum_by_key(
        [*partial_sums, *sum_by_key(inbox.read(_SUMS), "doc_id")], "doc_id"
    ):
        yield exchange.pack(totals, exchange.shard_of(_compute_salts(totals)), _SUMS)


def _sum_by_document(inbox: Inbox) -> Iterator[pa.RecordBatch]:
    return (
        batch
        for totals in sum_by_key(inbox.read(_SUMS), "doc_id")
        for batch in totals.to_batches()
    )
