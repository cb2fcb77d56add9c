"""Queries for individual feature blocks. Very wide blocks are returned in long format, by slice and measure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import (
    applicants,
    balances,
    credits,
    instalments,
    prior,
    recent_loans,
)
from riskloom.features.history import HistoryBlock
from riskloom.operators.slices import MEASURE, ROW_COUNT, SLICE
from riskloom.plans.dataset import build_cross_table_block
from riskloom.queries import write_and_reload
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, TARGET

_APPLICANT_OVERVIEW_COLUMNS = (
    "age_years",
    "code_gender_code",
    "days_last_phone_change",
    "days_employed_over_days_birth",
    "obs_30_cnt_social_circle_over_days_birth",
    "car_to_birth",
    "def_30_cnt_social_circle_over_def_60_cnt_social_circle",
    "obs_30_cnt_social_circle_over_obs_60_cnt_social_circle",
    "amt_income_total_over_amt_credit",
    "amt_annuity_over_amt_income_total",
    "amt_annuity_over_amt_credit",
    "ext_min_over_ext_max",
    "ext_std",
    "ext_mean_over1_days_birth",
    "ext_mean_over1_amt_annuity",
    "ext_mean_over1_amt_credit",
    "amt_income_total_times_ext_mean",
    "amt_goods_price_times_ext_mean",
    "amt_credit_over_amt_goods_price",
    "amt_credit_over1_cnt_children",
    "livingarea_avg_over_nonlivingarea_avg",
    "doc_kurt",
    "live_skew",
    "live_nulls",
    "amt_income_total_median_by_organization_type",
)


def applicant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full applicant feature block, and return a representative subset of its columns."""
    applicants_df = applicants.load_clean_applicants(SourceCatalog(spark, folder))
    block = write_and_reload(
        applicants.ApplicantEncoders.fit(applicants_df).block(applicants_df),
        "applicant_block",
    )
    return block.select(APPLICANT_ID, TARGET, *_APPLICANT_OVERVIEW_COLUMNS)


def monthly_status_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status profile of each external credit, by the age of its monthly records."""
    return credits.build_status_profiles(
        SourceCatalog(spark, folder).read("credit_history_monthly")
    )


def credit_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly statuses per credit and then per applicant, so that credits are weighted equally."""
    history, monthly = map(SourceCatalog(spark, folder).read, credits.TABLES)
    return credits.aggregate_status_profiles(
        history, credits.build_status_profiles(monthly)
    )


def external_credit_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's external credits: all, active, closed and recently opened."""
    history, monthly = map(SourceCatalog(spark, folder).read, credits.TABLES)
    block = HistoryBlock(
        history,
        credits.measured(history, credits.aggregate_report_spans(monthly)),
        credits.SLICING,
    )
    return block.long(credits.SPEC, ("min", "max", "mean", "sum", "std", "first")).drop(
        ROW_COUNT
    )


def prior_application_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each applicant's prior applications: all, approved, refused and recent."""
    sources = SourceCatalog(spark, folder)
    block = HistoryBlock(
        sources.read("prior_apps"), prior.measured(sources), prior.SLICING
    )
    return block.long(prior.SPEC, ("max", "mean", "sum", "std", "first")).drop(
        ROW_COUNT
    )


def pos_balance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate arrears and remaining instalments of POS and cash loans per applicant, by age bucket and overall."""
    pos_df = balances.with_monthly_measures(
        SourceCatalog(spark, folder).read("pos_balance")
    )
    return balances.SLICING.summarise(pos_df, balances.LOAN_SPEC).withColumnRenamed(
        ROW_COUNT, "pos_count"
    )


def card_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate card balances, drawings, payments and arrears per applicant, by age bucket and overall."""
    block = balances.card_block(SourceCatalog(spark, folder))
    statistics = ("min", "max", "mean", "sum", "std", "first")
    return block.long(balances.CARD_SPEC, statistics).withColumnRenamed(
        ROW_COUNT, "cc_count"
    )


def instalment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lateness, underpayments and payment changes over each applicant's all-time, recent and last N instalments."""
    statistics = ("nunique", "min", "max", "mean", "sum", "std", "first", "last")
    stats_df = instalments.block(SourceCatalog(spark, folder)).long(
        instalments.SPEC | instalments.CHANGE_SPEC, statistics
    )
    return stats_df.where(
        (col(SLICE) == "all") | ~col(MEASURE).isin(*instalments.CHANGE_SPEC)
    )


def recent_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize repayment behaviour on each of an applicant's three most recent loans."""
    block = recent_loans.block(SourceCatalog(spark, folder))
    stats_df = block.long(
        recent_loans.SPEC, ("nunique", "min", "max", "mean", "sum", "var")
    )
    return stats_df.withColumn(SLICE, col(SLICE).cast("int")).withColumnRenamed(
        SLICE, "loan_rank"
    )


def cross_table_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per applicant with ratios of historical to current application amounts, and trend ratios."""
    return build_cross_table_block(SourceCatalog(spark, folder))
