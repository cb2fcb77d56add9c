"""Idempotent batch ingestion of full source files, credit corrections and new payments."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from riskloom.features import instalments
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.ordered import top_n_per_group
from riskloom.operators.slices import Feature
from riskloom.runtime import run_concurrently
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.csv_lines import BAD, GOOD, parse_lines
from riskloom.sources.schemas import (
    APPLICANT_ID,
    CREDIT_ID,
    OUTCOME_TABLES,
    REQUIRED_TABLES,
    ROW_NO,
    SCHEMAS,
)
from riskloom.sources.stored import StoredTable

CREDIT_COLUMNS = SCHEMAS["credit_history"].names

_REPAYMENT_FEATURES = [
    Feature("instal_count", "all", "dpd", "size"),
    Feature("version_count", "all", "num_instalment_version", "nunique"),
    Feature("dpd_mean", "all", "dpd", "mean"),
    Feature("dpd_std", "all", "dpd", "std"),
    Feature("dpd_max_365day", "365day", "dpd", "max"),
    Feature("paid_sum", "all", "amt_payment", "sum"),
    Feature("late_mean_3times", "3times", "dpd_bool", "mean"),
]


def load_csv_sources(
    spark: SparkSession, folder: str, output: str, multiline: bool | None = None
) -> dict[str, DataFrame]:
    """Overwrite each typed table `<output>/<table>` with its source in `folder`, and return the reloaded tables.

    Outcome tables are loaded if present. All headers are validated before anything is written. `output` can then
    be used as a source folder.
    """
    sources = SourceCatalog(spark, folder, multiline)
    tables = [*REQUIRED_TABLES, *filter(sources.has, OUTCOME_TABLES)]
    dfs = run_concurrently(spark, [partial(sources.read, table) for table in tables])
    writers = [
        partial(StoredTable(spark, f"{output}/{table}").replace, df)
        for table, df in zip(tables, dfs)
    ]
    return dict(zip(tables, run_concurrently(spark, writers)))


class CreditInbox:
    """Routes external credit CSV lines to a typed `records` table or a `quarantine` table under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.records = StoredTable(spark, f"{folder}/records")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")

    def ingest(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Ingest lines (`row_no`, `file_name`, `csv_line`) once per `batch_id`, and return the valid records."""
        with judged_lines(lines) as parsed_df:
            return self.store(parsed_df, batch_id)

    def store(self, parsed_df: DataFrame, batch_id: str) -> DataFrame:
        """Like `ingest`, but for lines that have already been parsed and validated."""
        valid_df = parsed_df.where(col("verdict") == GOOD).select(
            ROW_NO, *CREDIT_COLUMNS
        )
        invalid_df = parsed_df.where(col("verdict") == BAD).select(
            "file_name", ROW_NO, "reason", "csv_line"
        )
        writers = [
            partial(self.records.append, valid_df, batch_id),
            partial(self.quarantine.append, invalid_df, batch_id),
        ]
        return run_concurrently(parsed_df.sparkSession, writers)[0]


@contextmanager
def judged_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield parsed credit lines with their validation `verdict`, cached so that multiple writes parse them once."""
    parsed_df = parse_lines(
        lines, "csv_line", SCHEMAS["credit_history"], required=(CREDIT_ID, APPLICANT_ID)
    ).persist()
    try:
        yield parsed_df
    finally:
        parsed_df.unpersist()


def merge_credit_delivery(
    initial_df: DataFrame, lines: DataFrame, folder: str, batch_id: str
) -> DataFrame:
    """Upsert a batch into the credit table `<folder>/credits`, initialized from `initial_df`, and return the table.

    The last valid line for each credit replaces its entire row. `origin` records the latest operation on a credit:
    'kept', 'updated' or 'inserted'.
    """
    spark = lines.sparkSession
    table = StoredTable(spark, f"{folder}/credits", key=[CREDIT_ID])
    seed_df = initial_df.select(*CREDIT_COLUMNS, lit("kept").alias("origin"))
    jobs = [
        lambda: CreditInbox(spark, folder).ingest(lines, batch_id),
        lambda: table.exists() or table.replace(seed_df),
    ]
    records, _ = run_concurrently(spark, jobs)
    latest_records = top_n_per_group(records, [CREDIT_ID], [desc(ROW_NO)], 1, "_place")
    existing_keys = table.read(near=records).select(
        CREDIT_ID, lit("updated").alias("origin")
    )
    changes = latest_records.join(existing_keys, CREDIT_ID, "left").fillna(
        {"origin": "inserted"}
    )
    table.upsert(changes.select(*CREDIT_COLUMNS, "origin"), batch_id)
    return table.read()


def refresh_repayment_features(
    payments: DataFrame, folder: str, batch_id: str
) -> DataFrame:
    """Append payments to `<folder>/payments`, incrementally update `<folder>/features`, and return the features.

    Only applicants with a new payment are recomputed. Their full history is used, since payments can arrive out of
    order. The `delivery` column holds the batch that last updated a row. Payments already stored are skipped.
    """
    spark = payments.sparkSession
    payments_table = StoredTable(spark, f"{folder}/payments", bucket_by=APPLICANT_ID)
    features_table = StoredTable(spark, f"{folder}/features", key=[APPLICANT_ID])
    if not features_table.has(batch_id):
        payments = payments.withColumn("delivery", lit(batch_id))
        if payments_table.exists():
            payments_table.append(
                payments.join(
                    payments_table.read(near=payments),
                    [APPLICANT_ID, ROW_NO],
                    "left_anti",
                ),
                batch_id,
            )
            bucket_rows = payments_table.read(near=payments)
            history = filter_by_keys(
                bucket_rows,
                bucket_rows.where(col("delivery") == batch_id),
                APPLICANT_ID,
                ROW_NO,
            )
        else:
            history = payments_table.append(payments, batch_id)
        updates = instalments.summarize_payments(
            history, _REPAYMENT_FEATURES
        ).withColumn("delivery", lit(batch_id))
        features_table.upsert(updates, batch_id)
    return features_table.read()
