"""Ingestion, cleaning and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from riskloom.features import prior
from riskloom.functions import arithmetic
from riskloom.plans import audits
from riskloom.plans.deliveries import CreditInbox, merge_credit_delivery
from riskloom.runtime import new_scratch_path
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, ROW_NO, SCHEMAS


def credit_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid credit CSV records, and quarantine invalid lines with their rejection reason."""
    lines = SourceCatalog(spark, folder).read("credit_csv_lines")
    return CreditInbox(spark, new_scratch_path(spark, "credit_inbox")).ingest(
        lines, "delivery"
    )


def credit_delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a batch of corrections and new credits into a stored copy of the credit table."""
    credits, lines = map(
        SourceCatalog(spark, folder).read, ("credit_history", "credit_csv_lines")
    )
    return merge_credit_delivery(
        credits, lines, new_scratch_path(spark, "credit_table"), "delivery"
    )


def safe_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the debt-to-credit ratio directly from raw CSV lines, tolerating malformed input."""
    fields = split("csv_line", ",")
    field_index = SCHEMAS["credit_history"].names.index
    operands = (
        SourceCatalog(spark, folder)
        .read("credit_csv_lines")
        .select(
            ROW_NO,
            get(fields, field_index("amt_credit_sum_debt")).alias("numerator"),
            get(fields, field_index("amt_credit_sum")).alias("denominator"),
        )
    )
    return operands.withColumn(
        "quotient", arithmetic.safe_divide(col("numerator"), col("denominator"))
    )


def optional_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior applications with their mean outcomes, simulating a missing card outcomes table."""
    sources = SourceCatalog(
        spark, folder, cc_outcomes=new_scratch_path(spark, "undelivered")
    )
    return prior.load_with_outcomes(sources).select(
        LOAN_ID, APPLICANT_ID, *prior.OUTCOME_COLUMNS
    )


def clean_prior_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior applications with sentinel day values set to null and smoothed amount ratios added."""
    applications = prior.cleaned(SourceCatalog(spark, folder).read("prior_apps"))
    return applications.select(
        LOAN_ID, APPLICANT_ID, *prior.SCHEDULE_COLUMNS, *prior.RATIOS
    )


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each cleaning rule drops or sets to null."""
    return audits.cleaning_audit(SourceCatalog(spark, folder))


def key_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned and duplicate history rows, which a feature build would drop or double-count."""
    return audits.check_key_integrity(SourceCatalog(spark, folder))


def history_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each applicant's history coverage per source, to identify thin-file applicants."""
    return audits.compute_history_coverage(SourceCatalog(spark, folder))
