"""Tests for folds and exact and approximate metrics against hand-computed and brute-force results."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from riskloom.features.applicants import EXT_SOURCE_COLUMNS
from riskloom.operators import metrics, ranking
from riskloom.queries import estimates, rankings
from riskloom.runtime import create_small_dataframe
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_TABLES
from tests.comparison import pairwise_auc, rows


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def read(folder, *tables):
    return pd.concat(
        [pd.read_parquet(Path(folder) / f"{table}.parquet") for table in tables],
        ignore_index=True,
    )


def test_tied_scores_share_average_rank_and_threshold(spark):
    records = [(1, 0.1, 0), (2, 0.4, 0), (3, 0.4, 1), (4, 0.9, 1), (5, None, 1)]
    scored_df = create_small_dataframe(
        spark, records, "id int, score double, label int"
    )
    assert [
        row[-1] for row in rows(ranking.percentile_rank(scored_df, "id", "score"))
    ] == [0.25, 0.625, 0.625, 1, None]
    result = metrics.ranking_metrics(scored_df).first()
    assert (result.auc, result.average_precision) == pytest.approx((0.875, 5 / 6))
    single_class_df = metrics.ranking_metrics(scored_df, ["label"]).select(
        "label", "auc", "average_precision"
    )
    assert rows(single_class_df) == [(0, None, None), (1, None, 1)]


def test_folds_are_balanced_and_shuffled(spark, folder):
    folds = (
        rankings.stratified_folds(spark, folder).toPandas().sort_values(APPLICANT_ID)
    )
    labelled = read(folder, "train_main").query(
        "target.notna() and code_gender != 'XNA'"
    )
    assert list(folds[APPLICANT_ID]) == sorted(labelled[APPLICANT_ID])
    for _, fold_ids in folds.groupby("target").fold:
        assert set(fold_ids) == {1, 2, 3, 4, 5}
        assert np.ptp(fold_ids.value_counts()) <= 1
        assert (fold_ids.diff() % 5).value_counts(normalize=True).max() < 0.4


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "int(id % 7 = 0) AS label")
    reordered_df = df.orderBy(-df.id).repartition(3)
    baseline_folds, reordered_folds, reseeded_folds = (
        rows(ranking.stratified_folds(input_df, "id", "label", 3, seed))
        for input_df, seed in ((df, 1), (reordered_df, 1), (df, 2))
    )
    assert baseline_folds == reordered_folds != reseeded_folds


def test_score_file_export(spark, folder):
    result = (
        rankings.score_file_export(spark, folder).toPandas().sort_values(APPLICANT_ID)
    )
    train = read(folder, "train_main")
    test = read(folder, "test_main").sort_values(APPLICANT_ID)
    auc_tag = str(round(pairwise_auc(train.target, train.ext_source_2), 6)).replace(
        ".", ""
    )
    np.testing.assert_allclose(result.target, test.ext_source_2.rank(pct=True))
    assert set(result.auc_tag) == {auc_tag}
    assert re.fullmatch(
        rf"submission_{auc_tag}_\d{{4}}(-\d\d){{4}}_seed_1024\.csv",
        result.output_name.iloc[0],
    )


def test_approximate_ranks_are_monotonic_and_within_tolerance(spark, folder):
    result = (
        estimates.approx_percentile_rank(spark, folder).toPandas().sort_values("score")
    )
    assert len(result) == len(read(folder, *APPLICATION_TABLES))
    np.testing.assert_allclose(
        result.pct_rank, result.score.rank(pct=True), rtol=0, atol=0.005
    )
    assert result.pct_rank.dropna().is_monotonic_increasing
    assert result.groupby("score").pct_rank.nunique().max() == 1


def test_approximate_auc_bounds_contain_exact_auc(spark, folder):
    train = read(folder, "train_main")
    result = estimates.approx_roc_auc(spark, folder).collect()
    assert sorted(row.score_name for row in result) == list(EXT_SOURCE_COLUMNS)
    for row in result:
        labels = train[train[row.score_name].notna()].target
        assert (row.positives, row.negatives) == (
            (labels == 1).sum(),
            (labels == 0).sum(),
        )
        assert (
            row.auc_low - 1e-12
            <= pairwise_auc(train.target, train[row.score_name])
            <= row.auc_high + 1e-12
        )
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.01


def test_approximate_roc_curve_is_within_tolerance(spark, folder):
    train = read(folder, "train_main")
    cumulative_counts = pd.crosstab(-train.ext_source_2, train.target).cumsum()
    vertices = np.vstack([[0, 0], cumulative_counts / cumulative_counts.iloc[-1]])
    exact_curve = np.concatenate(
        [np.linspace(start, end, 200) for start, end in zip(vertices, vertices[1:])]
    )
    curve = estimates.approx_roc_curve(spark, folder).toPandas().sort_values("point")
    assert list(curve.fpr) == [point / 100 for point in range(101)]
    assert curve.tpr.is_monotonic_increasing and (
        curve.tpr.iloc[0],
        curve.tpr.iloc[-1],
    ) == (0, 1)
    for point in curve[["fpr", "tpr"]].to_numpy():
        assert np.abs(exact_curve - point).max(axis=1).min() <= 0.01


def test_approximate_medians_are_within_rank_tolerance(spark, folder):
    applicants = read(folder, *APPLICATION_TABLES).query("code_gender != 'XNA'")
    for row in estimates.approx_median_encodings(spark, folder).collect():
        values = applicants[applicants[row.column_name] == row.value][
            row.measure
        ].dropna()
        assert row.value_count == len(values)
        if len(values):
            assert (
                min(
                    (values <= row.median_value).mean(),
                    (values >= row.median_value).mean(),
                )
                >= 0.49
            )
        else:
            assert row.median_value is None


def test_approximate_distinct_counts_are_within_five_percent(spark, folder):
    result = estimates.approx_distinct_counts(spark, folder).collect()
    assert len(result) == 11
    for row in result:
        keys = read(folder, row.table_name)[row.key_column]
        assert (row.row_count, row.key_estimate) == (
            len(keys),
            pytest.approx(keys.nunique(), rel=0.05, abs=2),
        )


def test_estimates_on_empty_tables(spark, empty_folder):
    assert estimates.approx_percentile_rank(spark, empty_folder).count() == 0
    assert {row[1:] for row in rows(estimates.approx_roc_auc(spark, empty_folder))} == {
        (0, 0, None, None, None)
    }
    assert [
        tpr for *_, tpr in rows(estimates.approx_roc_curve(spark, empty_folder))
    ] == [None] * 101
    assert {
        row[2:] for row in rows(estimates.approx_distinct_counts(spark, empty_folder))
    } == {(0, 0)}
