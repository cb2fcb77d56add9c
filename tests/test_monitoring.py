"""Tests for drift, weight of evidence, AUC intervals and arrears against brute-force and hand-computed results."""

import math

import numpy as np
import pytest

from riskloom.operators.divergence import compute_binned_divergence
from riskloom.operators.metrics import compute_auc_intervals
from riskloom.plans import portfolio
from riskloom.runtime import create_small_dataframe
from tests.comparison import rows

SCORES_SCHEMA = "name string, score double, label int"
# (month, days past due) records by loan ID. Loan 1 has a duplicate month; loans 2 and 4 have a missing month.
LOANS = {
    1: [(-4, 0), (-3, 0), (-3, 31), (-2, 91)],
    2: [(-9, 0), (-8, 0), (-6, 30)],
    3: [(-1, 0)],
    4: [(-5, 0), (-3, 60)],
}


@pytest.fixture
def reports(spark):
    records = [
        ("card", loan_id, month, days_late)
        for loan_id, history in LOANS.items()
        for month, days_late in history
    ]
    return create_small_dataframe(
        spark, records, "product string, loan long, month long, days_late int"
    )


def test_bins_use_baseline_quantiles_and_do_not_split_ties_or_nulls(spark):
    samples = {True: [1, 1, 1, 2, None], False: [0, 2, 3, 3, 3], None: [9]}
    records = [
        ("x", value, is_base) for is_base, values in samples.items() for value in values
    ]
    result = rows(
        compute_binned_divergence(
            create_small_dataframe(
                spark, records, "g string, value int, is_base boolean"
            ),
            ["g"],
            2,
        ),
        "bin",
    )
    assert [row[1:6] for row in result] == [
        (0, None, None, 1, 0),
        (1, 0, 1, 3, 1),
        (2, 2, 3, 1, 4),
    ]
    assert [row[6] for row in result] == pytest.approx(np.log([3, 7 / 3, 1 / 3]))
    assert [row[7] for row in result] == pytest.approx(
        [(4 * math.log(3) + 2 * math.log(7 / 3)) / 6.5] * 3
    )


def test_divergence_is_nonzero_only_for_shifted_distribution(spark):
    stack_expr = (
        "stack(2, 'same', id DIV 2, 'shifted', id DIV 2 + id % 2 * 3000) AS (g, value)"
    )
    bins = compute_binned_divergence(
        spark.range(20_000).selectExpr("id % 2 = 0 AS is_base", stack_expr), ["g"]
    ).collect()
    assert [row.base for row in bins] == [1000] * 20
    assert all(
        row.divergence > 0.25 if row.g == "shifted" else row.divergence == 0
        for row in bins
    )


def test_auc_standard_error_matches_pairwise_computation(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(3000) < 0.1).astype(int)
    scores = np.round(rng.normal(labels), 2)
    concordance = (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    std_error = math.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (concordance.mean(axis=0), concordance.mean(axis=1))
        )
    )
    scored_df = create_small_dataframe(
        spark,
        [("x", *row) for row in zip(scores.tolist(), labels.tolist())],
        SCORES_SCHEMA,
    )
    [result] = compute_auc_intervals(scored_df, ["name"], level=0.9).collect()
    assert (result.auc, result.std_error) == pytest.approx(
        (concordance.mean(), std_error)
    )
    assert (result.auc - result.auc_low, result.auc_high - result.auc) == pytest.approx(
        (1.644854 * std_error,) * 2
    )


def test_auc_interval_requires_two_rows_per_class(spark):
    labels_by_group = {"lone": [0, 0, 1], "one_class": [0, 0], "parted": [0, 0, 1, 1]}
    records = [
        (name, float(i), label)
        for name, labels in labels_by_group.items()
        for i, label in enumerate(labels)
    ]
    result = [
        row[3:]
        for row in rows(
            compute_auc_intervals(
                create_small_dataframe(spark, records, SCORES_SCHEMA), ["name"]
            )
        )
    ]
    assert result == [
        (1.0, None, None, None),
        (None, None, None, None),
        (1.0, 0.0, 1.0, 1.0),
    ]


def test_roll_rates_use_worst_monthly_status_and_skip_gaps(reports):
    assert [
        row[1:]
        for row in rows(portfolio.compute_roll_rates(reports), "from_state", "to_state")
    ] == [
        ("current", "current", 1, 0.5),
        ("current", "late_31_60", 1, 0.5),
        ("late_31_60", "late_over_90", 1, 1.0),
    ]


def test_arrears_curves_censor_loans_that_end_without_arrears(reports):
    curve = rows(portfolio.arrears_curves(reports), "months_on_book")
    assert [row[1:4] for row in curve] == [(0, 4, 0), (1, 3, 1), (2, 2, 1), (3, 1, 0)]
    assert [row[4] for row in curve] == pytest.approx([0, 1 / 3, 2 / 3, 2 / 3])
