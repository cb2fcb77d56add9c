"""Tests that each query expressible in SQL matches its reference SQL."""

import pytest

from riskloom.queries import discover_queries, get_expected_sql
from riskloom.sources.stored import StoredTable
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
SQL = get_expected_sql()
# These queries return a fixed set of rows, or must write their output tables, even on empty input.
EMPTY_INPUT_QUERIES = (
    "applicant_features",
    "cleaning_audit",
    "feature_auc_screen",
    "fold_metric_summary",
    "history_signal_report",
    "key_integrity_report",
    "one_hot_applicants",
    "stream_credit_status",
)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("category_vocabulary", "vocabulary"),
        ("group_median_encodings", "medians"),
        ("group_mean_encodings", "means"),
    ],
)
def test_encodings_are_written_to_output_path(
    spark, awkward_folder, tmp_path, name, table
):
    QUERIES[name](spark, awkward_folder, output=str(tmp_path))
    assert_matches_sql(
        StoredTable(spark, tmp_path / table).read(), SQL[name], awkward_folder
    )
