"""Queries that run a streaming job until all available source data is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.settings import QUICK_PRESET
from riskloom.runtime import new_scratch_path
from riskloom.sources.catalog import SourceCatalog
from riskloom.streaming import applications, histories, ingest


def stream_credit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a stream of credit CSV lines, and return the running totals per file."""
    lines = SourceCatalog(spark, folder).stream("credit_csv_lines")
    return ingest.ingest_credit_lines(
        lines, new_scratch_path(spark, "credit_intake")
    ).catch_up()


def stream_instalment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each applicant's repayment statistics from a stream of payments."""
    payments = SourceCatalog(spark, folder).stream("inst_records")
    return histories.repayment_features(
        payments, new_scratch_path(spark, "repayment_features")
    ).catch_up()


def stream_last_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features over each applicant's last three and last ten payments, handling out-of-order arrivals."""
    payments = SourceCatalog(spark, folder).stream("inst_records")
    features = histories.last_payments(
        payments, new_scratch_path(spark, "last_payments")
    ).catch_up()
    return features.drop(histories.RETAINED_PAYMENTS_COLUMN)


def stream_card_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate card usage per applicant and age bucket from a stream of statements."""
    statements = SourceCatalog(spark, folder).stream("cc_balance")
    return histories.card_buckets(
        statements, new_scratch_path(spark, "card_buckets")
    ).catch_up()


def stream_credit_status(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate a stream of monthly status records per credit and then per applicant."""
    sources = SourceCatalog(spark, folder)
    monthly_records = sources.stream("credit_history_monthly")
    credits = sources.read("credit_history")
    return histories.credit_status(
        monthly_records, credits, new_scratch_path(spark, "credit_status")
    ).catch_up()


def stream_applicant_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich a stream of applications with stored encodings and history features."""
    sources = SourceCatalog(spark, folder)
    return applications.enrichment(
        sources.stream("test_main"), sources, new_scratch_path(spark, "enrichment")
    ).catch_up()


def stream_applicant_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score a stream of applications with the saved fold models."""
    sources = SourceCatalog(spark, folder)
    return applications.scoring(
        sources.stream("test_main"),
        sources,
        new_scratch_path(spark, "scoring"),
        QUICK_PRESET,
    ).catch_up()
