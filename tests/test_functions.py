import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from riskloom.functions import arithmetic, names, periods
from riskloom.runtime import create_small_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def run(expression, schema, *rows):
        return [
            row[0]
            for row in create_small_dataframe(session, rows, schema)
            .select(expression)
            .collect()
        ]

    return run


def test_ratio_with_zero_denominator_is_null_or_infinite(evaluate):
    operands = ("a int, b int", (6, 4), (1, 0), (-1, 0), (0, 0), (None, 0), (1, None))
    assert evaluate(arithmetic.ratio("a", "b"), *operands) == [
        1.5,
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(arithmetic.ratio("a", "b", "inf"), *operands) == [
        1.5,
        math.inf,
        -math.inf,
        None,
        None,
        None,
    ]
    assert evaluate(
        arithmetic.smoothed_ratio("a", "b"), "a int, b int", (6, 0), (6, -1)
    ) == [6, None]


def test_integer_arithmetic_does_not_overflow(evaluate):
    extremes = ("a int, b int", (2**31 - 1, -(2**31)))
    assert evaluate(arithmetic.difference("a", "b"), *extremes) == [2**32 - 1]
    assert evaluate(arithmetic.product("a", "b"), *extremes) == [-(2**31) * (2**31 - 1)]


def test_safe_divide_handles_invalid_input(evaluate):
    cases = {
        ("6", " 3 "): 2,
        ("1", "0"): 0,
        ("x", "2"): 0,
        ("", "2"): 0,
        (None, "2"): 0,
        ("Infinity", "2"): 0,
        ("1e999", "2"): 0,
        ("NaN", "0"): 0,
        ("NaN", "2"): None,
        ("2", "nan"): None,
    }
    assert evaluate(
        arithmetic.safe_divide(col("a"), col("b")), "a string, b string", *cases
    ) == [*cases.values()]


def test_positive_part_and_flag_map_null_to_zero(evaluate):
    values = ("x int", (-3,), (0,), (5,), (None,))
    assert evaluate(arithmetic.positive_part("x"), *values) == [0, 0, 5, 0]
    assert evaluate(arithmetic.flag(col("x") > 0), *values) == [0, 0, 1, 0]


def test_days_to_years_truncates(evaluate):
    assert evaluate(
        arithmetic.days_to_years("x"), "x int", (-729,), (-730,), (364,), (None,)
    ) == [1, 2, 0, None]


def test_age_buckets_are_right_closed(evaluate):
    cases = {
        (0,): "2mon",
        (2,): "2mon",
        (3,): "4mon",
        (36,): "36mon",
        (37,): "above",
        (None,): None,
    }
    assert evaluate(
        periods.period_name(periods.build_age_bucket_filters("x")), "x int", *cases
    ) == [*cases.values()]


@pytest.mark.parametrize(("inclusive", "period"), [(True, "30day"), (False, "90day")])
def test_lookback_boundary(evaluate, inclusive, period):
    lookbacks = periods.build_lookback_filters("x", inclusive=inclusive)
    assert evaluate(periods.period_name(lookbacks), "x int", (-30,), (9,)) == [
        period,
        "30day",
    ]


def test_feature_names_are_sanitized_and_duplicates_suffixed():
    raw = ["a, b", "x:[y]", "Retired", "retired", "x_y_", "ID"]
    assert names.make_unique_feature_names(raw, taken=["id"]) == [
        "a_ b",
        "x_y_",
        "Retired",
        "retired__2",
        "x_y___2",
        "ID__2",
    ]


@given(st.lists(st.text('aA_2,:"', max_size=5)))
def test_feature_names_are_unique_and_sanitizing_is_idempotent(raw):
    sanitized = names.make_unique_feature_names(raw)
    assert len({name.lower() for name in sanitized}) == len(raw)
    assert names.make_unique_feature_names(sanitized) == sanitized


def test_drop_list_matches_unsanitized_names_and_ignores_unknown_names():
    assert names.exclude_dropped_names(
        ["cc_count", "type_a_ b", "kept"], ["CC_COUNT", "TYPE_a, b", "unknown"]
    ) == ["kept"]
