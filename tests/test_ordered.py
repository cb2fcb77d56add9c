"""Tests that splitting skewed groups preserves results and keeps partitions small."""

from itertools import groupby
from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from riskloom.operators import ordered
from riskloom.operators.skew import SALT_COLUMN, SaltingPlan, aggregate_skewed_by_key
from riskloom.runtime import create_small_dataframe
from tests.comparison import rows

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def events():
    """Skewed events: half are in the 'large' group, a quarter have a null group, and most share the same day."""
    rng = Random(1)
    groups = ["large", "large", None, "small"]
    return [
        (
            row_id,
            (
                f"small-{row_id % 500}"
                if (group := rng.choice(groups)) == "small"
                else group
            ),
            rng.choice([0.0, -0.0, 0.0, float("inf"), float(rng.randrange(-900, 900))]),
            rng.choice([None, rng.randrange(100)]),
        )
        for row_id in range(ROW_COUNT)
    ]


@pytest.fixture(params=[1, 7], ids=["one partition", "scattered"])
def frame(spark, events, request):
    return create_small_dataframe(
        spark, events, "id bigint, team string, day double, amount int"
    ).repartition(request.param)


def test_row_numbers_and_lag_values_continue_across_range_boundaries(frame, events):
    expected = []
    for _, group in groupby(
        sorted(events, key=lambda e: (str(e[1]), e[2], e[0])), key=lambda e: e[1]
    ):
        prev_amount = None
        for row_number, (row_id, _, _, amount) in enumerate(group, start=1):
            expected.append((row_id, row_number, prev_amount))
            prev_amount = amount
    result = ordered.add_row_numbers(
        frame, ["team"], ["day", "id"], "number", preceding={"before": "amount"}
    )
    assert result.columns == [*frame.columns, "number", "before"]
    assert rows(result.select("id", "number", "before")) == sorted(expected)


def test_running_totals_continue_across_range_boundaries(frame, events):
    pdf = pd.DataFrame(events, columns=frame.columns).fillna({"team": "", "amount": 0})
    sums = pdf.groupby(["team", "day"]).amount.sum()
    expected = pd.concat(
        [sums, sums.groupby("team").cumsum(), sums.groupby("team").transform("sum")],
        axis=1,
    )
    result = ordered.compute_running_totals(
        frame, ["team"], "day", {"x": zeroifnull("amount")}
    ).fillna({"team": ""})
    assert rows(result, "team", "day") == [
        (*key, *totals) for key, *totals in expected.itertuples()
    ]


def test_row_numbers_order_strings_by_code_point(spark):
    texts = [f"{char}{i}" for char in 'aA é"\\￮😀' for i in range(400)]
    result = ordered.add_row_numbers(
        create_small_dataframe(spark, [(text,) for text in texts], "text string"),
        [],
        ["text"],
        "n",
    )
    assert [text for text, _ in rows(result, "n")] == sorted(texts)


def test_range_partitioner_bounds_window_partition_size(frame):
    labelled_df = ordered._RangePartitioner(frame, ["team"], ["day", "id"]).label(frame)
    assert (
        labelled_df.groupBy("team", "_range").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 8
    )


def test_only_non_skewed_keys_are_shuffled_before_aggregation(frame):
    input_dfs = []

    def sum_by_team(df):
        input_dfs.append(df)
        return df.groupBy("team").sum("amount")

    assert rows(aggregate_skewed_by_key(frame, "team", sum_by_team)) == rows(
        frame.groupBy("team").sum("amount")
    )
    assert rows(input_dfs[1].select("team").distinct()) == [(None,), ("large",)]


def test_salting_splits_and_replicates_only_skewed_keys(frame):
    salting_plan = SaltingPlan(frame, ["team"])
    teams_df = frame.select("team").distinct()
    assert (
        salting_plan.split(frame, "id")
        .groupBy("team", SALT_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROW_COUNT / 8
    )
    assert rows(
        salting_plan.copy(teams_df).where(col(SALT_COLUMN) == 1).select("team")
    ) == [(None,), ("large",)]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(0, 99, numPartitions=4).selectExpr("id", "id % 2 AS k")
    ordered.top_n_per_group(df, ["k"], ["id"], 3, "n").explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
