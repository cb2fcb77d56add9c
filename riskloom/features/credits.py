"""External credit features: an applicant's current and past credits with other lenders, and their monthly reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.features.history import DEFAULT_STATISTICS, HistoryBlock, build_share_spec
from riskloom.features.options import FeatureOptions
from riskloom.functions.arithmetic import OnZero, as_double, difference, ratio
from riskloom.functions.periods import build_age_bucket_filters, build_lookback_filters
from riskloom.operators import encoding
from riskloom.operators.cleaning import nullify_if_below, apply_cleaning_rules
from riskloom.operators.columns import get_string_columns
from riskloom.operators.joins import CategoryLookup, attach
from riskloom.operators.slices import ALL_ROWS_CONDITION, SliceConfig, build_features
from riskloom.runtime import run_concurrently
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, ROW_NO

TABLES = ("credit_history", "credit_history_monthly")

# Day offsets below this value (about 110 years ago) are data errors.
_MIN_VALID_DAY = -40000
RULES = tuple(
    nullify_if_below(column, _MIN_VALID_DAY)
    for column in ("days_credit_enddate", "days_credit_update", "days_enddate_fact")
)

_SLICE_FILTERS = {
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
    **build_lookback_filters("days_credit", inclusive=False),
}
SLICING = SliceConfig(
    APPLICANT_ID, {"all": ALL_ROWS_CONDITION, **_SLICE_FILTERS}, order=CREDIT_ID
)

# Derived measures and their operands. The "credict" misspelling is kept to match existing feature names.
_DIFFERENCES = {
    "credict_sum_left": (
        "amt_credit_sum",
        "amt_credit_sum_debt",
        "amt_credit_sum_limit",
    ),
    "days_credit_last": ("days_credit_enddate", "credit_day_overdue"),
    "days_credit_early": ("days_credit_enddate", "days_enddate_fact"),
}
_RATIOS = {
    **{
        f"credict_sum_{x}_perc": (f"amt_credit_sum_{x}", "amt_credit_sum")
        for x in ("debt", "limit", "overdue")
    },
    "annuity_credit_perc": ("amt_annuity", "days_credit"),
    "annuity_credit_sum_perc": ("amt_annuity", "amt_credit_sum"),
}
_REPORTED_MEASURES = (
    "days_credit",
    "credit_day_overdue",
    "days_credit_enddate",
    "days_credit_update",
    "amt_credit_sum",
    "amt_credit_sum_debt",
    "amt_credit_sum_limit",
    "amt_credit_sum_overdue",
    "amt_credit_max_overdue",
)
SPEC = {
    **dict.fromkeys([*_REPORTED_MEASURES, *_DIFFERENCES, *_RATIOS], DEFAULT_STATISTICS),
    "amt_annuity": ("max", "mean", "sum", "first"),
    "cnt_credit_prolong": ("sum",),
    "credit_type_amt_annuity": ("mean", "std"),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

_AGE_BUCKETS = build_age_bucket_filters("months_balance")
_PER_CREDIT_SLICING = SliceConfig(
    CREDIT_ID, {"all": ALL_ROWS_CONDITION, **_AGE_BUCKETS}
)
_SPAN_FEATURES = build_features(
    "{measure}_{statistic}", ["all"], {"months_balance": ("min", "max", "size")}
)
_STATUS_FEATURES = [
    feature
    for statistic in ("max", "mean", "std")
    for feature in build_features(
        "{statistic}_status_{slice}", _AGE_BUCKETS, {"status_code": (statistic,)}
    )
]
# Averaging per-credit aggregates weights every credit equally, regardless of how many monthly reports it has.
_ROLLUP_SPEC = {
    feature.name: ("mean",) for feature in _STATUS_FEATURES + _SPAN_FEATURES
}


def _with_age(monthly_reports: DataFrame) -> DataFrame:
    return monthly_reports.withColumn(
        "months_balance", F.abs(as_double("months_balance"))
    )


def aggregate_report_spans(monthly_reports: DataFrame) -> DataFrame:
    """Return the minimum and maximum report age and the report count for each credit."""
    return _PER_CREDIT_SLICING.wide(_with_age(monthly_reports), _SPAN_FEATURES)


def build_status_profiles(
    monthly_reports: DataFrame, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Return the `aggregate_report_spans` columns plus status code max, mean and std by age bucket for each credit.

    By default, statuses are label-encoded in order of first appearance, which does not reflect severity. Pass an
    ordered `statuses` list to encode them by severity.
    """
    if statuses is None:
        codes = encoding.fit_codes(monthly_reports, ["status"], [ROW_NO])
    else:
        codes = encoding.build_codes_from_list(
            monthly_reports.sparkSession, "status", statuses
        )
    encoded_df = encoding.factorize(
        _with_age(monthly_reports), CategoryLookup(codes), ["status"], ROW_NO
    )
    return _PER_CREDIT_SLICING.wide(encoded_df, _STATUS_FEATURES + _SPAN_FEATURES)


def aggregate_status_profiles(credits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Average each status profile column over each applicant's credits."""
    return SLICING.wide(
        attach(credits, CREDIT_ID, [profiles]),
        build_features("{measure}_{statistic}", ["all"], _ROLLUP_SPEC),
    )


def measured(
    credits: DataFrame, report_summaries: DataFrame, on_zero: OnZero = "null"
) -> DataFrame:
    """Clean the credits, join their report summaries, and add derived measures and the mean annuity by credit type."""
    return _fit_measures(credits, on_zero)(_with_reports(credits, report_summaries))


def _with_reports(credits: DataFrame, report_summaries: DataFrame) -> DataFrame:
    return attach(apply_cleaning_rules(credits, RULES), CREDIT_ID, [report_summaries])


def _fit_measures(
    credits: DataFrame, on_zero: OnZero
) -> Callable[[DataFrame], DataFrame]:
    """Fit mean annuity by type on all credits and return a transform adding it and derived measures to cleaned rows."""
    means = CategoryLookup(
        encoding.to_lookup_format(
            encoding.fit_means(credits, ["credit_type"], ["amt_annuity"])
        )
    )
    encodings = {"credit_type_amt_annuity": ("credit_type", "amt_annuity")}
    differences = {
        name: difference(*operands) for name, operands in _DIFFERENCES.items()
    }
    ratios = {name: ratio(*operands, on_zero) for name, operands in _RATIOS.items()}
    return lambda df: means.attach(df, encodings, CREDIT_ID).withColumns(
        differences | ratios
    )


def get_categorical_columns(credits: DataFrame) -> list[str]:
    """Return the columns used for category shares (null is a category): all string columns except the currency."""
    return get_string_columns(credits, other_than=["credit_currency"])


def block(
    sources: SourceCatalog, options: FeatureOptions = FeatureOptions()
) -> HistoryBlock:
    credits, monthly_reports = map(sources.read, TABLES)
    jobs = [
        lambda: _with_reports(credits, build_status_profiles(monthly_reports)),
        lambda: _fit_measures(credits, options.on_zero),
        lambda: options.indicators(
            credits, get_categorical_columns(credits), taken=SPEC, null_category=True
        ),
    ]
    credits_with_reports, add_derived_measures, indicators = run_concurrently(
        sources.spark, jobs
    )

    def add_measures(df: DataFrame) -> DataFrame:
        return encoding.one_hot_encode(add_derived_measures(df), indicators)

    features = [
        *build_features(
            "bureau_{measure}_{statistic}",
            ["all"],
            {**SPEC, **_ROLLUP_SPEC, **build_share_spec(indicators)},
        ),
        *build_features("bureau_{slice}_{measure}_{statistic}", _SLICE_FILTERS, SPEC),
    ]
    return HistoryBlock(
        credits, credits_with_reports, SLICING, features, indicators, add_measures
    )
