"""Tests that all four output layouts of a sliced aggregation match pandas."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.features.history import HistoryBlock
from riskloom.operators.slices import ALL_ROWS_CONDITION, SliceConfig, build_features
from riskloom.runtime import create_small_dataframe
from tests.comparison import rows

STATISTICS = (
    "size",
    "count",
    "nunique",
    "sum",
    "min",
    "max",
    "mean",
    "std",
    "var",
    "first",
    "last",
)
MEASURES = [f"m{i}" for i in range(7)]
SLICE_CONFIG = SliceConfig(
    "entity",
    {
        "all": ALL_ROWS_CONDITION,
        "recent": "day >= -30",
        "old": "day < -300",
        "never": "day > 5",
    },
    "id",
)


@pytest.fixture(scope="module")
def history():
    rng = np.random.default_rng(3)
    return pd.DataFrame(
        {
            "id": np.arange(400),
            "entity": rng.zipf(1.3, 400) % 60,
            "day": rng.choice([np.nan, -1, -30, -31, -400], 400),
            **{
                name: rng.choice([np.nan, np.nan, 0.0, -0.0, 2.5, -7.0, 1e6], 400)
                for name in MEASURES
            },
        }
    )


@pytest.fixture
def frame(spark, history):
    return spark.createDataFrame(pa.Table.from_pandas(history)).repartition(5)


def compute_expected_with_pandas(history, feature, keep_empty):
    condition = SLICE_CONFIG.slices[feature.slice]
    slice_pdf = history if condition == ALL_ROWS_CONDITION else history.query(condition)
    aggregated = (
        slice_pdf.groupby("entity")[feature.measure]
        .agg(feature.statistic)
        .reindex(np.unique(history.entity))
    )
    return (
        aggregated.fillna(0)
        if keep_empty and feature.statistic in STATISTICS[:4]
        else aggregated
    )


@pytest.mark.parametrize("keep_empty", [False, True])
@pytest.mark.parametrize(
    ("layout", "spec"),
    [
        ("wide", {"m0": STATISTICS}),
        ("packed", dict.fromkeys(MEASURES, STATISTICS)),
        (
            "packed",
            {
                **dict.fromkeys(MEASURES, ("max", "first")),
                "m2": ("mean",),
                "m4": ("nunique", "size"),
            },
        ),
    ],
)
def test_wide_and_packed_layouts_match_pandas(frame, history, layout, spec, keep_empty):
    config = replace(SLICE_CONFIG, keep_empty=keep_empty)
    features = build_features("{slice}.{measure} {statistic}", config.slices, spec)
    features_df = (
        config.wide(frame, features)
        if layout == "wide"
        else config.packed(frame, features).unpack()
    )
    result = features_df.toArrow().sort_by("entity").to_pandas()
    assert list(result.columns) == ["entity", *(feature.name for feature in features)]
    for feature in features:
        expected = compute_expected_with_pandas(history, feature, keep_empty)
        np.testing.assert_allclose(
            result[feature.name], expected, atol=1e-9, err_msg=feature.name
        )


@pytest.mark.parametrize("keep_empty", [False, True])
def test_long_layout_matches_pandas(frame, history, keep_empty):
    result = (
        replace(SLICE_CONFIG, keep_empty=keep_empty)
        .long(frame, MEASURES, STATISTICS)
        .toArrow()
        .to_pandas()
    )
    assert ("never" in set(result["slice"])) == keep_empty
    for feature in build_features(
        "", SLICE_CONFIG.slices, dict.fromkeys(MEASURES, STATISTICS)
    ):
        actual = result[
            (result["slice"] == feature.slice) & (result.measure == feature.measure)
        ].set_index("entity")
        expected = compute_expected_with_pandas(history, feature, keep_empty)
        np.testing.assert_allclose(
            actual[f"value_{feature.statistic}"].reindex(expected.index),
            expected,
            atol=1e-9,
        )


def test_summarise_keeps_all_null_slices_and_omits_empty_slices(spark):
    history_df = create_small_dataframe(
        spark,
        [(1, 1, -10, None), (2, 2, -100, 7.0)],
        "id int, entity int, day int, x double",
    )
    summary_df = SLICE_CONFIG.summarise(history_df, {"x": ("sum", "max")})
    assert rows(summary_df, "entity", "slice") == [
        (1, "all", 1, 0, None),
        (1, "recent", 1, 0, None),
        (2, "all", 1, 7, 7),
    ]


def test_first_aggregate_requires_order_column(frame):
    with pytest.raises(ValueError, match="order column"):
        replace(SLICE_CONFIG, order=None).summarise(frame, {"m0": ("first",)})


def count_block_partitions(spark, entity_count, rows_per_entity, statistics):
    measure_exprs = (f"double(id) AS {name}" for name in MEASURES)
    history_df = spark.range(entity_count * rows_per_entity).selectExpr(
        "id", f"id % {entity_count} AS entity", "0 AS day", *measure_exprs
    )
    return (
        HistoryBlock(history_df, history_df, SLICE_CONFIG)
        .long(MEASURES, statistics)
        .rdd.getNumPartitions()
    )


def test_partition_count_scales_with_entity_count(spark, monkeypatch):
    monkeypatch.setattr("riskloom.runtime._MAX_TASK_BYTES", 1 << 18)
    small_input_partitions, large_input_partitions = (
        count_block_partitions(spark, entity_count, 1, ["max"])
        for entity_count in (1000, 4000)
    )
    assert large_input_partitions >= 3 * small_input_partitions


def test_partition_count_scales_with_history_length_for_distinct_counts(
    spark, monkeypatch
):
    monkeypatch.setattr("riskloom.runtime._MAX_TASK_BYTES", 1 << 20)
    short_history_partitions, long_history_partitions = (
        count_block_partitions(spark, 300, rows_per_entity, ["nunique"])
        for rows_per_entity in (10, 50)
    )
    assert long_history_partitions >= 3 * short_history_partitions
