"""Test that loads and merges are idempotent and can be retried after a failure."""

import pyarrow.csv
import pytest

from riskloom.plans import deliveries
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import REQUIRED_TABLES
from tests import tables
from tests.comparison import assert_same_rows
from tests.stops import stopped_before


@pytest.fixture
def sources(spark, awkward_folder):
    return SourceCatalog(spark, awkward_folder)


def test_csv_load_is_idempotent_and_readable_by_source_catalog(spark, tmp_path):
    for name in REQUIRED_TABLES:
        pyarrow.csv.write_csv(tables.awkward()[name], tmp_path / f"{name}.csv")
    for _ in range(2):
        loaded = deliveries.load_csv_sources(
            spark, tmp_path, f"{tmp_path}/typed", multiline=True
        )
    assert {name: df.count() for name, df in loaded.items()} == {
        n: len(tables.awkward()[n]) for n in loaded
    }
    assert_same_rows(
        SourceCatalog(spark, f"{tmp_path}/typed").read("prior_apps").toArrow(),
        tables.awkward()["prior_apps"],
    )


def test_every_line_is_stored_quarantined_or_skipped(spark, sources, tmp_path):
    inbox = deliveries.CreditInbox(spark, tmp_path)
    lines_df = sources.read("credit_csv_lines")
    for _ in range(2):
        inbox.ingest(lines_df, "monday")
    quarantined_df = inbox.quarantine.read()
    assert inbox.records.read().count() + quarantined_df.count() + 2 == lines_df.count()
    assert quarantined_df.columns == ["file_name", "row_no", "reason", "csv_line"]
    assert {row.reason for row in quarantined_df.collect()} >= {
        "unclosed or misplaced quote",
        "18 fields instead of 17",
        "unreadable number in days_credit",
        "missing sk_id_curr",
    }


def test_incremental_refresh_matches_full_rebuild(sources, tmp_path):
    payments_df = sources.read("inst_records")
    folder = f"{tmp_path}/stepwise"
    first_batch_df = payments_df.where("row_no > 90")
    second_batch_df = payments_df.where("row_no <= 90")
    deliveries.refresh_repayment_features(first_batch_df, folder, "first")
    with stopped_before("features/"):
        deliveries.refresh_repayment_features(second_batch_df, folder, "second")
    for batch_id in ("second", "second", "resent"):
        features_df = deliveries.refresh_repayment_features(
            second_batch_df, folder, batch_id
        )

    rebuilt_df = deliveries.refresh_repayment_features(
        payments_df, f"{tmp_path}/whole", "all"
    )
    assert_same_rows(
        features_df.drop("delivery").toArrow(), rebuilt_df.drop("delivery").toArrow()
    )
    assert (
        features_df.where("delivery = 'second'").count()
        == second_batch_df.select("sk_id_curr").distinct().count()
    )
    assert features_df.where("delivery = 'resent'").count() == 0
