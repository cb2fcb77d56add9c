"""Tests that streaming jobs match batch results regardless of micro-batch boundaries and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskloom.plans.deliveries import CreditInbox
from riskloom.sources.catalog import SourceCatalog
from riskloom.streaming import applications, histories, ingest
from tests import tables
from tests.comparison import assert_same_rows
from tests.stops import stopped_before

# Query name -> (streaming source table, job factory, output table whose second write is interrupted).
JOBS = {
    "stream_instalment_features": (
        "inst_records",
        lambda df, _, out: histories.repayment_features(df, out),
        "features",
    ),
    "stream_last_payments": (
        "inst_records",
        lambda df, _, out: histories.last_payments(df, out),
        "features",
    ),
    "stream_card_buckets": (
        "cc_balance",
        lambda df, _, out: histories.card_buckets(df, out),
        "features",
    ),
    "stream_credit_status": (
        "credit_history_monthly",
        lambda df, catalog, out: histories.credit_status(
            df, catalog.read("credit_history"), out
        ),
        "features",
    ),
    "stream_credit_ingest": (
        "credit_csv_lines",
        lambda df, _, out: ingest.ingest_credit_lines(df, out),
        "accounts",
    ),
    "stream_applicant_enrichment": ("test_main", applications.enrichment, "features"),
}


@pytest.fixture
def run_with_stops(spark, awkward_folder, tmp_path):
    """Stream a table as three micro-batches, simulating a failure before the second write and after the third."""

    def run(source_table, make_job, output_table):
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "output"
        input_dir.mkdir()
        source_data = tables.awkward()[source_table]

        def write_input_file(part):
            pq.write_table(
                source_data.take(np.arange(part, len(source_data), 3)),
                input_dir / f"{part}.parquet",
            )

        def process_available():
            catalog = SourceCatalog(
                spark, awkward_folder, **{source_table: str(input_dir)}
            )
            return make_job(
                catalog.stream(source_table, files_per_batch=1),
                catalog,
                str(output_dir),
            ).catch_up()

        write_input_file(0)
        write_input_file(1)
        with stopped_before(f"{output_table}/00000002"):
            process_available()
        write_input_file(2)
        process_available()
        for commit_file in (output_dir / "checkpoint" / "commits").glob("*2*"):
            commit_file.unlink()
        return process_available()

    return run


def test_stream_fails_on_missing_column_in_initial_or_later_file(spark, tmp_path):
    payments = tables.awkward()["inst_records"]
    input_dir = tmp_path / "inbox"
    catalog = SourceCatalog(
        spark,
        tables.write({"inst_records": payments.drop_columns("amt_payment")}, tmp_path),
    )
    with pytest.raises(ValueError, match="lacks the columns amt_payment"):
        catalog.stream("inst_records")

    catalog = SourceCatalog(
        spark, tmp_path, inst_records=tables.write({"first": payments}, input_dir)
    )
    job = histories.repayment_features(
        catalog.stream("inst_records"), f"{tmp_path}/output"
    )
    output_before_failure = job.catch_up().toArrow()
    tables.write({"second": payments.drop_columns("amt_payment")}, input_dir)
    with pytest.raises(Exception, match="second.parquet lacks the column amt_payment"):
        job.catch_up()
    assert_same_rows(job.table.read().toArrow(), output_before_failure)
