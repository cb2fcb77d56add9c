"""Resample sources to match target weights using entropy balancing (Hainmueller, 2012).

The baseline samples each document once on average and at most `max_copies` times. Among the mixes that give each source
its target word count, the one closest to the baseline in relative entropy exponentially tilts the odds of each copy:

    rate = max_copies * e / (max_copies - 1 + e),   e = exp(source tilt * document size)

The tilts minimise the convex dual, whose gradient is a source's expected word count minus its target. They are solved
with Newton's method, using Spark to aggregate gradients and curvatures. Rates are then rounded to integer copy counts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nvl,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.frames import (
    get_first_row_per_key,
    identity,
    make_text_udf,
    ensure_parallelism,
    text,
    variant,
)
from riskloom.llm.texts import TokenizedTexts
from riskloom.operators.ordered import add_row_numbers
from riskloom.runtime import checkpoint

MAX_COPIES = 3
DOCUMENTS_PER_LANE = 1000

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100
# Per-source lookup tables hold a source ID and a few numeric columns, so this many rows stay under 32 MB.
_MAX_BROADCAST_SOURCES = 200_000
_COPY_BATCH_SIZE = 1 << 16
_PLAN_SCHEMA = "identity struct<doc_id: long, text_hash: long>, variant long, source_no long, size long, rate double, copies int"


def assign_cyclic_weights(
    documents_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` by repeating `weight_cycle` over the sources in code point order, nulls last."""
    sources_df = checkpoint(documents_df.select(_source_column()).distinct())
    sort_keys_df = sources_df.select(
        "source", isnull("source").cast("int").alias("late"), nvl("source", lit(""))
    )
    numbered_df = add_row_numbers(
        sort_keys_df.toDF("source", "late", "name"), [], ["late", "name"], "place"
    )
    weight = array(*(lit(float(weight)) for weight in weight_cycle))[
        ((col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def build_mixing_plan(
    documents_df: DataFrame,
    weights_df: DataFrame,
    max_copies: int = MAX_COPIES,
    lane_documents: int = DOCUMENTS_PER_LANE,
) -> DataFrame:
    """Compute how many times to sample each row of `documents_df`, which must also have a `source` column.

    The total word count is allocated to sources in proportion to `weights_df`, a table of `source` and `weight`. Each
    target is capped at `max_copies` times the source's size, and the excess is redistributed. Returns `doc_id`,
    `source`, `size` (in words), `source_size`, `target`, `rate` and `copies`. The result is deterministic and
    independent of partitioning.

    A null source is treated like any other. Sources without a positive weight are excluded (zero copies). Texts with no
    words have size 0 and get one copy unless their source is excluded. Duplicate rows are counted and rounded
    individually. Empty input returns no rows.
    """
    plan_df = _plan_copies(
        documents_df, lit(0).cast("long"), weights_df, max_copies, lane_documents
    )
    return plan_df.select(
        "identity.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
    )


def mix_corpus(
    documents_df: DataFrame,
    weights_df: DataFrame,
    max_copies: int = MAX_COPIES,
    lane_documents: int = DOCUMENTS_PER_LANE,
) -> DataFrame:
    """Replicate each row according to `build_mixing_plan`, leaving its ID and all other columns unchanged.

    Rows that differ in any column are treated as distinct, even if they have the same ID and text.
    """
    variant_col = variant(struct("*"))
    plan_df = _plan_copies(
        documents_df, variant_col, weights_df, max_copies, lane_documents
    )
    # Deduplicate identical rows and sum their copies. The sum may be too large for one array, so explode in batches.
    copies_df = plan_df.groupBy(struct("identity", "variant").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    keyed_df = documents_df.select(
        struct("*").alias("row"),
        struct(identity(), variant_col.alias("variant")).alias("key"),
    )
    sampled_df = get_first_row_per_key(keyed_df, "key").join(
        copies_df.where("copies > 0"), "key"
    )
    batches_df = sampled_df.select(
        "row", explode(sequence("copies", lit(1), lit(-_COPY_BATCH_SIZE))).alias("owed")
    )
    return batches_df.select(
        "row", explode(sequence(lit(1), least("owed", lit(_COPY_BATCH_SIZE))))
    ).select("row.*")


def _plan_copies(
    documents_df: DataFrame,
    variant_col: Column,
    weights_df: DataFrame,
    max_copies: int,
    lane_documents: int,
) -> DataFrame:
    """Compute each row's copy count. `variant_col` is kept as `variant` and breaks ties on equal ID and text."""
    if max_copies < 2:
        raise ValueError("max_copies must be at least 2, or no source could grow")
    word_count_udf = make_text_udf(
        lambda texts: pa.array(TokenizedTexts(texts).counts), "long"
    )
    texts_df = ensure_parallelism(
        documents_df.select(
            identity(), variant_col.alias("variant"), _source_join_key(), text()
        )
    )
    sized_df = checkpoint(
        texts_df.select(
            "identity", "variant", "origin", word_count_udf("text").alias("size")
        )
    )
    sources_df = _with_targets(sized_df, weights_df, max_copies)
    source_stats = sources_df.agg(
        count("*"), zeroifnull(F.sum(octet_length("origin.source")))
    ).first()
    can_broadcast = source_stats[0] + source_stats[1] / 100 <= _MAX_BROADCAST_SOURCES
    prepare_lookup = broadcast if can_broadcast else checkpoint

    sized_df = sized_df.join(
        prepare_lookup(sources_df.select("origin", "source_no", "documents")), "origin"
    )
    size_counts_df = checkpoint(sized_df.groupBy("source_no", "size").count())
    tilts_df = _solve_tilts(size_counts_df, sources_df, max_copies, prepare_lookup)
    rates_df = sized_df.join(prepare_lookup(tilts_df), "source_no").withColumn(
        "rate", _sampling_rate(max_copies)
    )

    bucket = pmod(xxhash64("identity"), ceil(col("documents") / lane_documents)).alias(
        "lane"
    )
    bucketed_df = rates_df.select(
        "identity", "variant", "source_no", "size", "rate", bucket
    ).repartition("source_no", "lane")
    sorted_df = bucketed_df.sortWithinPartitions(
        "source_no", "lane", desc("size"), xxhash64("identity"), "variant"
    )
    rounded_df = sorted_df.mapInArrow(
        partial(_round_rates, max_copies=max_copies), _PLAN_SCHEMA
    )
    return rounded_df.join(
        prepare_lookup(
            sources_df.select("source_no", "origin", "source_size", "target")
        ),
        "source_no",
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(_source_column()).alias("origin")


def _with_targets(
    sized_df: DataFrame, weights_df: DataFrame, max_copies: int
) -> DataFrame:
    """Return one row per source, with a `source_no` ID and its `target` word count."""
    weights_df = (
        weights_df.where("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    totals_df = sized_df.groupBy("origin").agg(
        count("*").alias("documents"),
        F.sum("size").alias("source_size"),
        F.sum(col("size").cast("decimal(19)") * col("size"))
        .cast("double")
        .alias("squares"),
    )
    sources_df = totals_df.join(weights_df, "origin", "left").fillna(0.0, "weight")
    sources_df = checkpoint(
        sources_df.withColumn("source_no", monotonically_increasing_id())
    )

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        num_capped, remaining_words, remaining_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size") - zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected copy count. A tilt of -inf excludes a source, and +inf samples it up to its cap."""
    exponent = when(col("tilt") == -math.inf, col("tilt")).when(
        col("size") > 0, expr("tilt * size")
    )
    return max_copies / (1 + (max_copies - 1) * exp(-zeroifnull(exponent)))


def _solve_tilts(
    size_counts_df: DataFrame, sources_df: DataFrame, max_copies: int, prepare_lookup
) -> DataFrame:
    """Solve for each source's `tilt`, given its document `count` per `size`.

    The expected word count is convex in the tilt below zero and S-shaped above, so a Newton step can overshoot. Each
    source tracks a bracket around the root of its gradient and falls back to bisection when a step would leave it.
    """
    cap_fraction = try_divide("target", col("source_size") * max_copies)
    # Initial estimate, which is exact when all of a source's documents have the same size.
    estimate = (
        log((max_copies - 1) * cap_fraction / (1 - cap_fraction))
        * col("source_size")
        / col("squares")
    )
    initial_tilt = (
        when(col("weight") == 0, -math.inf)
        .when(cap_fraction.isNull(), 0.0)
        .when(cap_fraction < 1, estimate)
        .otherwise(math.inf)
    )
    state_df = sources_df.select(
        "source_no",
        "target",
        initial_tilt.alias("tilt"),
        when(initial_tilt > 0, 0.0).otherwise(-math.inf).alias("low"),
        when(initial_tilt < 0, 0.0).otherwise(math.inf).alias("high"),
    )

    rate = _sampling_rate(max_copies)
    word_count = col("count") * col("size")
    tilt = col("tilt")
    for _ in range(_MAX_ITERATIONS):
        derivatives = size_counts_df.join(
            prepare_lookup(state_df), "source_no"
        ).groupBy(*state_df.columns)
        derivatives = derivatives.agg(
            (_deterministic_sum(word_count * rate) - col("target")).alias("gradient"),
            _deterministic_sum(
                word_count * rate * (1 - rate / max_copies) * col("size")
            ).alias("curvature"),
        )
        gradient = col("gradient")
        is_converged = F.abs(gradient) <= _TOLERANCE * (col("target") + 1)
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton_tilt = tilt - try_divide(gradient, "curvature")
        fallback_tilt = when(F.abs(low + high) < math.inf, (low + high) / 2).otherwise(
            2 * tilt
        )
        next_tilt = (
            when(is_converged, tilt)
            .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
            .otherwise(fallback_tilt)
        )
        updated_df = checkpoint(
            derivatives.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "settled": is_converged}
            )
        )
        state_df = updated_df.select(*state_df.columns)
        if updated_df.where("NOT settled").count() == 0:
            return state_df.select("source_no", "tilt")
    raise ArithmeticError(f"The tilts did not settle in {_MAX_ITERATIONS} steps")


def _deterministic_sum(column: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns round every document identically."""
    return F.sum(column.cast("decimal(38, 12)")).cast("double")


def _round_rates(
    batches: Iterator[pa.RecordBatch], max_copies: int
) -> Iterator[pa.RecordBatch]:
    """Round rates within each hash bucket (`lane`), longest document first, carrying forward the error in words."""
    current_bucket, residual_words = None, 0.0
    for batch in batches:
        copy_counts = []
        for *bucket, size, rate in zip(
            *(batch[name].to_pylist() for name in ("source_no", "lane", "size", "rate"))
        ):
            if bucket != current_bucket:
                current_bucket, residual_words = bucket, 0.0
            copies = min(
                max(round(rate + residual_words / size if size else rate), 0),
                max_copies,
            )
            residual_words += (rate - copies) * size
            copy_counts.append(copies)
        yield batch.drop_columns("lane").append_column(
            "copies", pa.array(copy_counts, pa.int32())
        )
