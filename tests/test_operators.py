"""Tests for row statistics, cleaning rules, encoders, joins and packed tables."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators import cleaning, encoding, joins
from riskloom.operators.packed import PackedTable, RatioFeature
from riskloom.operators.shares import compute_indicator_shares
from riskloom.runtime import create_small_dataframe
from tests.comparison import rows

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)


def test_cleaning_preserves_nulls_and_non_matching_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, "XNA", 0), (2, "xna", -1), (3, None, 7), (4, "M", 0)],
        "id int, g string, x int",
    )
    rules = [
        cleaning.drop_if_equal("g", "XNA"),
        cleaning.nullify_if_below("x", 0),
        cleaning.nullify_if_equal("x", 7),
    ]
    assert rows(cleaning.apply_cleaning_rules(df, rules)) == [
        (2, "xna", None),
        (3, None, None),
        (4, "M", 0),
    ]


@PARAMETRIZE_JOIN_STRATEGIES
def test_category_codes_are_assigned_by_first_occurrence(spark, limit):
    train_df = create_small_dataframe(
        spark, [(4, "b"), (2, "a"), (3, None), (1, "b")], "id int, kind string"
    )
    lookup = joins.CategoryLookup(encoding.fit_codes(train_df, ["kind"], ["id"]), limit)
    batch_df = train_df.union(
        create_small_dataframe(spark, [(5, "unseen")], "id int, kind string")
    )
    assert [
        code for *_, code in rows(encoding.factorize(batch_df, lookup, ["kind"], "id"))
    ] == [0, 1, -1, 0, -1]


@PARAMETRIZE_JOIN_STRATEGIES
def test_medians_of_skewed_categories_are_exact(spark, limit):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(
        {
            "id": np.arange(6000),
            "few": rng.choice(["most", "most", "most", "some", None], 6000),
            "many": (rng.zipf(1.2, 6000) % 900).astype(str),
            "x": np.where(
                rng.random(6000) < 0.2, np.nan, rng.normal(size=6000).round(3)
            ),
        }
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf))
    lookup = joins.CategoryLookup(
        encoding.to_lookup_format(encoding.fit_medians(df, ["few", "many"], ["x"])),
        limit,
    )
    result = (
        lookup.attach(df, {"by_few": ("few", "x"), "by_many": ("many", "x")}, "id")
        .toArrow()
        .sort_by("id")
    )
    assert result.column_names == [*pdf.columns, "by_few", "by_many"]
    for column in ("few", "many"):
        np.testing.assert_allclose(
            result[f"by_{column}"], pdf.groupby(column).x.transform("median")
        )


def test_one_hot_encoding_with_and_without_null_category(spark):
    df = create_small_dataframe(
        spark, list(enumerate(["b", "B", None, "nan"])), "id int, c string"
    )
    encoded_df = encoding.one_hot_encode(df, encoding.fit_indicators(df, ["c"])).drop(
        "c"
    )
    assert encoded_df.columns == ["id", "c_B", "c_b__2", "c_nan"]
    assert rows(encoded_df) == [(0, 0, 1, 0), (1, 1, 0, 0), (2, 0, 0, 0), (3, 0, 0, 1)]
    null_encoded_df = encoding.one_hot_encode(
        df, encoding.fit_indicators(df, ["c"], null_category=True)
    )
    assert rows(null_encoded_df.select("id", "c_nan")) == [
        (0, 0),
        (1, 0),
        (2, 1),
        (3, 1),
    ]


def test_fit_indicators_raises_instead_of_truncating_above_limit(spark):
    df = spark.range(10_001).selectExpr("string(id) AS c")
    assert len(encoding.fit_indicators(df, ["c"])) == 10_001
    with pytest.raises(ValueError, match="use codes or mean encodings"):
        encoding.fit_indicators(df, ["c"], limit=10_000)


def test_indicator_shares_and_sparse_one_hot_support_high_cardinality(spark):
    df = spark.range(12_000).selectExpr(
        "id", "id % 2 AS owner", "lpad(string(id), 5) AS c"
    )
    assert rows(
        encoding.one_hot_encode_sparse(df, ["c"], "id").select("id", "position")
    ) == [(n, n) for n in range(12_000)]
    expected = {
        (owner, f"c_{n:5}", (n % 2 == owner) / 6000)
        for owner in (0, 1)
        for n in range(12_000)
    }
    assert set(rows(compute_indicator_shares(df, "owner", ["c"]))) == expected | {
        (0, "c_nan", 0),
        (1, "c_nan", 0),
    }


@PARAMETRIZE_JOIN_STRATEGIES
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_on_skewed_keys_matches_standard_join(spark, limit, how):
    left_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    right_df = create_small_dataframe(
        spark,
        [(0, "large"), (4, "small"), (-1, "unused"), (None, "null")],
        "key int, note string",
    )
    result = joins.broadcast_or_salted_join(
        left_df, right_df, ["key"], how, "id", limit
    )
    assert rows(result) == rows(
        left_df.join(right_df, "key", how).select(result.columns)
    )


def test_packed_table_join_ratios_and_unpack(spark):
    large_id = 2**53 + 1
    left_df = create_small_dataframe(
        spark,
        [(1, "text", 2), (2, "text", 0), (large_id, "text", 4)],
        "id bigint, t string, `a.b` int",
    )
    right_df = create_small_dataframe(
        spark, [(1, 0.1), (2, 5.0), (9, 1.0)], "id bigint, c double"
    )
    joined = PackedTable.pack(left_df, ["id"]).attach(
        "id", [PackedTable.pack(right_df, ["id"])]
    )
    table = joined.with_ratios([RatioFeature("r", "c", "a.b")]).select(["r", "a.b"])
    assert table.narrow().unpack().dtypes == [
        ("id", "bigint"),
        ("r", "float"),
        ("a.b", "float"),
    ]
    assert rows(table.unpack()) == [(1, 0.05, 2), (2, None, 0), (large_id, None, 4)]
    with pytest.raises(ValueError, match="lacks the columns c"):
        table.select(["c"])


def test_packed_join_partition_count_scales_with_width(spark, monkeypatch):
    def count_partitions(width):
        df = spark.range(100).selectExpr("id", f"array_repeat(0D, {width}) AS features")
        left, right = (
            PackedTable(df, [f"{prefix}{i}" for i in range(width)]) for prefix in "ab"
        )
        return left.attach("id", [right]).frame.rdd.getNumPartitions()

    monkeypatch.setattr("riskloom.runtime._MAX_TASK_BYTES", 16_000)
    assert (count_partitions(30), count_partitions(120)) == (3, 12)
