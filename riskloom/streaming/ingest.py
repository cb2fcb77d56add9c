"""Streaming ingestion of credit delivery files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from riskloom.plans.deliveries import CreditInbox, judged_lines
from riskloom.sources.csv_lines import BAD, GOOD, SKIPPED
from riskloom.sources.stored import StoredTable
from riskloom.streaming.job import StreamJob


def ingest_credit_lines(lines: DataFrame, folder: str) -> StreamJob:
    """Build a job that validates lines, stores them in a `CreditInbox` in `folder`, and keeps running totals per file.

    The totals are updated last, so they never include a line that has not been stored yet.
    """
    inbox = CreditInbox(lines.sparkSession, folder)
    totals_table = StoredTable(
        lines.sparkSession, f"{folder}/accounts", key=["file_name"]
    )
    verdict = col("verdict")
    metrics = {
        f"{status}_lines": (verdict == status).cast("long")
        for status in (GOOD, BAD, SKIPPED)
    }
    metrics["credit_sum"] = zeroifnull(when(verdict == GOOD, col("amt_credit_sum")))

    def ingest_batch(batch_df: DataFrame, batch_label: str) -> None:
        with judged_lines(batch_df) as validated_df:
            inbox.store(validated_df, batch_label)
            metrics_df = validated_df.withColumns(metrics).select("file_name", *metrics)
            if totals_table.exists():
                files_df = validated_df.select("file_name").distinct()
                metrics_df = metrics_df.unionByName(
                    totals_table.read(near=files_df).join(
                        files_df, "file_name", "left_semi"
                    )
                )
            totals_table.upsert(
                metrics_df.groupBy("file_name").agg(
                    *(F.sum(name).alias(name) for name in metrics)
                ),
                batch_label,
            )

    return StreamJob(lines, folder, totals_table, ingest_batch)
