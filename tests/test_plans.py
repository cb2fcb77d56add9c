"""Tests for the physical plan properties that queries need to scale on a cluster."""

import re

import numpy as np
import pytest

from riskloom.features import balances
from riskloom.operators.encoding import fit_medians
from riskloom.operators.metrics import ranking_metrics
from riskloom.operators.packed import PackedTable, RatioFeature
from riskloom.operators.ranking import percentile_rank
from riskloom.queries import discover_queries
from riskloom.sources.catalog import SourceCatalog
from tests import tables

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, sample_folder, capsys, stored_plans):
    def explain(name):
        QUERIES[name](spark, sample_folder).explain("formatted")
        return "\n".join([*stored_plans, capsys.readouterr().out])

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "percentile_rank",
        "rank_blend",
        "roc_auc",
        "risk_decile_report",
        "stratified_folds",
        "payment_changes",
    ],
)
def test_ordered_queries_avoid_single_partition_cross_join_and_python_udfs(plan, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python", plan(name)
    )


@pytest.mark.parametrize("name", ["arrears_roll_rates", "arrears_curves"])
def test_arrears_reports_scan_each_balance_table_once_without_joins(plan, name):
    plan_text = plan(name)
    assert plan_text.count("ReadSchema") == 2 and not re.search(
        "Join|SinglePartition", plan_text
    )


@pytest.mark.parametrize("name", ["clean_prior_applications", "approx_percentile_rank"])
def test_row_wise_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("risk_decile_report")
    assert set(re.findall("ReadSchema: (.*)", plan_text)) == {
        "struct<target:int,ext_source_2:double>"
    }
    assert "IsNotNull(target)" in plan_text


@pytest.fixture
def card_plan(spark, tmp_path, capsys):
    """Return a function that explains the card block for 6,000 statements with the given applicant IDs.

    The function returns the plan fragment above each file scan.
    """

    def explain(applicant_ids):
        statements = tables.awkward()["cc_balance"].take(np.arange(6000) % 600)
        statements = statements.set_column(0, "row_no", [np.arange(6000)]).set_column(
            1, "sk_id_curr", [applicant_ids]
        )
        balances.card_block(
            SourceCatalog(spark, tables.write({"cc_balance": statements}, tmp_path))
        ).packed().frame.explain()
        return capsys.readouterr().out.split("FileScan")[:-1]

    return explain


def test_feature_block_shuffles_non_skewed_keys_once(card_plan):
    non_skewed_plan, skewed_plan = card_plan(np.maximum(np.arange(6000), 4000))
    assert non_skewed_plan.count("Exchange") == 1
    assert skewed_plan.rindex("partial_") > skewed_plan.rindex("Exchange")


def test_feature_block_without_skew_scans_and_shuffles_once(card_plan):
    [non_skewed_plan] = card_plan(np.arange(6000) // 3)
    assert non_skewed_plan.count("Exchange") == 1


def test_chained_packed_joins_shuffle_each_table_once(spark, capsys):
    def create_packed_table(name):
        return PackedTable.pack(
            spark.range(50).selectExpr("id", f"id + 1 AS {name}"), ["id"]
        )

    ratio_table = (
        create_packed_table("a")
        .attach("id", [create_packed_table("b")], tasks=3)
        .with_ratios([RatioFeature("a_to_b", "a", "b")])
    )
    joined_df = ratio_table.attach("id", [create_packed_table("c")], tasks=3).frame
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    assert joined_df.rdd.getNumPartitions() == 3


def test_payment_window_is_computed_once(spark, sample_folder, stored_plans, capsys):
    QUERIES["instalment_features"](spark, sample_folder).explain()
    assert not re.search("FileScan|Window", capsys.readouterr().out)
    [window_plan] = stored_plans
    assert window_plan.count("row_number()") == 1 and window_plan.count("FileScan") == 2


@pytest.mark.parametrize(
    ("operator", "reads"),
    [
        (lambda df: percentile_rank(df, "id", "score"), 2),
        (lambda df: fit_medians(df, ["kind"], ["score"]), 1),
        (ranking_metrics, 1),
    ],
)
def test_exact_ranks_medians_and_metrics_scan_input_at_most_twice(
    spark, operator, reads
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(6000).selectExpr(
        "id", "greatest(id, 2000D) AS score", "id % 2 AS label", "'a' AS kind"
    )
    operator(df.mapInArrow(count_rows, df.schema)).collect()
    assert rows_read.value == reads * 6000
