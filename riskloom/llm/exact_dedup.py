"""Exact deduplication with separate handling of heavy hitters, using only DataFrame functions.

Two texts are duplicates if they are identical after removing ASCII whitespace. The canonical row of each group is
the one with the most code points, with ties broken by the smallest `doc_id`, nulls last.

A Misra-Gries summary finds candidate heavy-hitter digests. A second pass computes their exact counts and canonical
rows, which are broadcast so that these skewed keys are resolved without a shuffle. Only the other rows are shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from riskloom.llm.frames import doc_id, get_first_row_per_key, text
from riskloom.runtime import checkpoint, get_shuffle_parallelism

DEFAULT_COUNTERS = 4096
# At about 150 bytes per heavy hitter, this caps the broadcast at 15 MB.
MAX_COUNTERS = 100_000

_WHITESPACE = " \t\n\x0b\x0c\r"


def exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `documents`.

    `keep_id` is the id of the canonical row, and `text_sha256` the digest of the text without whitespace. Null, empty
    and blank texts form one group. Identical rows each count towards `group_size` and get the same result, so every
    copy of a canonical row is marked `kept`. Empty input returns no rows. `counters` affects only the query plan.
    """
    digests = checkpoint(documents.select(*_digest_columns()))
    joined_df = digests.join(
        broadcast(find_heavy_hitter_groups(digests, counters)), "text_sha256", "left"
    )
    unskewed_df = joined_df.where(isnull("group_size")).select(*digests.columns)
    result = joined_df.where(isnotnull("group_size")).unionByName(
        unskewed_df.join(_aggregate_by_digest(unskewed_df), "text_sha256")
    )
    return result.select(
        "doc_id", "keep_id", "group_size", _is_canonical().alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep exactly one row per duplicate group, even if the canonical row is repeated. Columns are unchanged."""
    heavy_hitters = find_heavy_hitter_groups(
        checkpoint(documents.select(*_digest_columns())), counters
    )
    wrapped_df = documents.select(struct("*").alias("row"), *_digest_columns())
    candidates = wrapped_df.join(broadcast(heavy_hitters), "text_sha256", "left").where(
        isnull("group_size") | _is_canonical()
    )
    order_by = desc("n_chars"), asc_nulls_last("doc_id")
    return get_first_row_per_key(
        candidates.select(*wrapped_df.columns), "text_sha256", *order_by
    ).select("row.*")


def find_heavy_hitter_groups(digests: DataFrame, counters: int) -> DataFrame:
    """Find duplicated digests that occur in more than 1 in `counters` rows, with their canonical rows and exact counts.

    Returns fewer than `counters` rows. A digest that the summary misses is simply shuffled with the other rows.
    """
    if not 1 <= counters <= MAX_COUNTERS:
        raise ValueError(f"counters must be from 1 to {MAX_COUNTERS}")
    candidate_groups = _aggregate_by_digest(
        digests.join(
            broadcast(_misra_gries(digests, counters)), "text_sha256", "left_semi"
        )
    )
    return checkpoint(
        candidate_groups.where(col("group_size") > max(digests.count() // counters, 1))
    )


def _misra_gries(digests: DataFrame, counters: int) -> DataFrame:
    """Return the digests retained by a Misra-Gries summary, at most `counters` of them.

    `approx_top_k` maintains Misra-Gries counters in each map task. It decrements by the median counter rather than the
    minimum, so it is given four times as many. Task summaries are first merged in buckets, so that no single task
    receives them all. Bucket summaries are then merged by the standard rule: sum the counters, subtract the
    (`counters` + 1)-th largest, and keep those that remain positive.
    """
    summary = expr(f"approx_top_k(text_sha256, {counters}, {4 * counters})")
    bucket = spark_partition_id() % get_shuffle_parallelism(digests.sparkSession)
    bucket_summaries = (
        digests.withColumn("lane", bucket).groupBy("lane").agg(summary.alias("top"))
    )
    merged_counts = (
        bucket_summaries.select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("counter"))
    )
    top_counts = checkpoint(
        merged_counts.orderBy(desc("counter"), "item").limit(counters + 1)
    )
    decrement = top_counts.agg(
        when(count("*") > counters, F.min("counter")).otherwise(0)
    ).scalar()
    return top_counts.where(col("counter") > decrement).select(
        col("item").alias("text_sha256")
    )


def _digest_columns() -> list[Column]:
    normalized_text = reduce(
        lambda acc, char: replace(acc, lit(char)), _WHITESPACE, text()
    )
    return [
        doc_id(),
        length(text()).alias("n_chars"),
        sha2(normalized_text, 256).alias("text_sha256"),
    ]


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    """Compute the canonical row and group size per digest, with partial aggregation before the shuffle."""
    canonical = F.min(
        struct((-col("n_chars")).alias("shortness"), isnull("doc_id"), "doc_id")
    )
    return digests.groupBy("text_sha256").agg(
        canonical["doc_id"].alias("keep_id"),
        (-canonical["shortness"]).alias("keep_chars"),
        count("*").alias("group_size"),
    )


def _is_canonical() -> Column:
    return col("doc_id").eqNullSafe(col("keep_id")) & (
        col("n_chars") == col("keep_chars")
    )
