"""Streaming credit history features. The data has no event time, so there is no watermark and state never expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    min_by,
    struct,
    zeroifnull,
)

from riskloom.features import balances, instalments
from riskloom.functions.periods import period_name
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.slices import Feature, build_features
from riskloom.runtime import checkpoint
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, ROW_NO
from riskloom.sources.stored import StoredTable
from riskloom.streaming.job import StreamJob, upsert_aggregate

_REPAYMENT_FEATURES = [
    Feature("instal_count", "all", "dpd", "size"),
    *build_features("dpd_{statistic}", ["all"], {"dpd": ("max", "mean", "std")}),
    Feature("shortfall_max", "all", "payment_diff", "max"),
    Feature("paid_sum", "all", "amt_payment", "sum"),
    *build_features(
        "late_mean_{slice}", instalments.LOOKBACK_FILTERS, {"dpd_bool": ("mean",)}
    ),
]
_LAST_PAYMENT_FEATURES = [
    *build_features(
        "late_mean_{slice}", instalments.LATEST_FILTERS, {"dpd_bool": ("mean",)}
    ),
    *build_features(
        "paid_sum_{slice}", instalments.LATEST_FILTERS, {"amt_payment": ("sum",)}
    ),
    *build_features(
        "pay_day_std_{slice}",
        instalments.LATEST_FILTERS,
        {"days_entry_payment": ("std",)},
    ),
]
# The array column in which `last_payments` stores each applicant's ten latest payments, and its struct fields.
RETAINED_PAYMENTS_COLUMN = "payments"
_PAYMENT_COLUMNS = (
    ROW_NO,
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)


def repayment_features(payments: DataFrame, folder: str) -> StreamJob:
    """Build a job that incrementally updates repayment statistics per applicant."""
    aggregates = map(instalments.SLICING.aggregate, _REPAYMENT_FEATURES)
    return upsert_aggregate(
        instalments.measured(payments).groupBy(APPLICANT_ID).agg(*aggregates),
        [APPLICANT_ID],
        folder,
    )


def card_buckets(statements: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates card usage per applicant and age `bucket`, dropping statements with a null month."""
    usage_df = (
        balances.measured_cards(statements.where(isnotnull("months_balance")))
        .groupBy(APPLICANT_ID, period_name(balances.BUCKETS).alias("bucket"))
        .agg(
            count("*").alias("row_count"),
            avg("amt_balance").alias("balance_mean"),
            F.max("sk_dpd").alias("dpd_max"),
            avg("drawing_perc").alias("per_drawing_mean"),
            zeroifnull(F.sum("amt_drawings_current")).alias("drawings_sum"),
        )
    )
    return upsert_aggregate(usage_df, [APPLICANT_ID, "bucket"], folder)


def last_payments(payments: DataFrame, folder: str) -> StreamJob:
    """Build a job that updates features over each applicant's latest three and ten payments, in any arrival order.

    Each feature row stores the ten payments it was computed from, which are re-ranked together with each micro-batch.
    Unlike a per-applicant stateful function, this prunes the rows of a skewed applicant before the shuffle.
    """
    table = StoredTable(payments.sparkSession, f"{folder}/features", key=[APPLICANT_ID])

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        candidates_df = batch_df
        if table.exists():
            existing_df = table.read(near=batch_df).join(
                batch_df.select(APPLICANT_ID).distinct(), APPLICANT_ID, "left_semi"
            )
            candidates_df = batch_df.unionByName(
                existing_df.select(APPLICANT_ID, inline(RETAINED_PAYMENTS_COLUMN))
            )
        updates_df = (
            instalments.measured(instalments.get_latest_payments(candidates_df))
            .groupBy(APPLICANT_ID)
            .agg(
                min_by(ROW_NO, instalments.POSITION).alias("latest_row_no"),
                *map(instalments.SLICING.aggregate, _LAST_PAYMENT_FEATURES),
                collect_list(struct(*_PAYMENT_COLUMNS)).alias(RETAINED_PAYMENTS_COLUMN),
            )
        )
        table.upsert(updates_df, batch_label)

    return StreamJob(
        payments.select(APPLICANT_ID, *_PAYMENT_COLUMNS), folder, table, merge_batch
    )


def credit_status(reports: DataFrame, credits: DataFrame, folder: str) -> StreamJob:
    """Build a job that aggregates monthly reports into `<folder>/credits`, then re-aggregates affected applicants.

    `credits` maps each credit to its applicant. Reports with no matching credit are dropped.
    """
    spark = reports.sparkSession
    credit_table = StoredTable(
        spark, f"{folder}/credits", key=[CREDIT_ID], bucket_by=APPLICANT_ID
    )
    applicant_table = StoredTable(spark, f"{folder}/features", key=[APPLICANT_ID])
    age_months = F.abs("months_balance")
    credit_totals_df = reports.groupBy(CREDIT_ID).agg(
        count("*").alias("month_count"),
        count_if(col("status") == "current").alias("current_months"),
        F.min(age_months).alias("newest_age"),
        F.max(age_months).alias("oldest_age"),
    )

    def roll_up(updates_df: DataFrame, _: str) -> None:
        upserted_df = credit_table.upsert(
            checkpoint(updates_df).join(
                credits.select(CREDIT_ID, APPLICANT_ID), CREDIT_ID
            )
        )
        applicant_table.upsert(
            filter_by_keys(
                credit_table.read(near=upserted_df),
                upserted_df,
                APPLICANT_ID,
                CREDIT_ID,
            )
            .groupBy(APPLICANT_ID)
            .agg(
                count("*").alias("credit_count"),
                F.sum("month_count").alias("month_count"),
                avg(col("current_months") / col("month_count")).alias("current_share"),
                F.min("newest_age").alias("newest_age"),
                F.max("oldest_age").alias("oldest_age"),
            )
        )

    return StreamJob(credit_totals_df, folder, applicant_table, roll_up)
