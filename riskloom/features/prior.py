"""Prior application features: an applicant's previous applications to this lender and their outcomes."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from riskloom.features.applicants import DAYS_SENTINEL
from riskloom.features.history import DEFAULT_STATISTICS, HistoryBlock, build_share_spec
from riskloom.features.options import FeatureOptions
from riskloom.functions.arithmetic import OnZero, smoothed_ratio
from riskloom.functions.periods import build_lookback_filters
from riskloom.operators import encoding
from riskloom.operators.cleaning import nullify_if_equal, apply_cleaning_rules
from riskloom.operators.columns import union_by_name, get_string_columns
from riskloom.operators.joins import CategoryLookup, attach
from riskloom.operators.slices import ALL_ROWS_CONDITION, SliceConfig, build_features
from riskloom.runtime import run_concurrently
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID, OUTCOME_TABLES, SCHEMAS

TABLES = ("prior_apps", *OUTCOME_TABLES)

SCHEDULE_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)
RULES = tuple(nullify_if_equal(column, DAYS_SENTINEL) for column in SCHEDULE_COLUMNS)

_APPROVED_FILTER = "name_contract_status = 'Approved'"
SLICING = SliceConfig(
    APPLICANT_ID,
    {
        "prev": ALL_ROWS_CONDITION,
        "approved": _APPROVED_FILTER,
        "refused": "name_contract_status = 'Refused'",
        **build_lookback_filters("days_decision", (30, 90, 120)),
        "oneyear": f"{_APPROVED_FILTER} AND days_decision >= -365",
    },
    order=LOAN_ID,
)

# Smoothed ratios as (numerator, denominator). "coods" is the established spelling of that feature name.
RATIOS = {
    "app_credit_perc": ("amt_application", "amt_credit"),
    "app_coods_perc": ("amt_application", "amt_goods_price"),
    "annuity_credit_perc": ("amt_annuity", "amt_credit"),
    "goods_price_credit_perc": ("amt_credit", "amt_goods_price"),
}
OUTCOME_COLUMNS = tuple(SCHEMAS[table].names[-1] for table in OUTCOME_TABLES)
# Each of these categorical columns is mean-encoded against each of these measures.
ENCODED_CATEGORIES = (
    "code_reject_reason",
    "name_cash_loan_purpose",
    "name_goods_category",
    "product_combination",
)
ENCODED_MEASURES = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_down_payment",
    *OUTCOME_COLUMNS,
)
_ENCODINGS = {
    "_".join(pair): pair for pair in product(ENCODED_CATEGORIES, ENCODED_MEASURES)
}

SPEC = {
    **dict.fromkeys(
        ["amt_application", "amt_down_payment", *RATIOS], DEFAULT_STATISTICS
    ),
    **dict.fromkeys(["amt_annuity", "amt_credit"], ("max", "mean", "sum", "first")),
    **dict.fromkeys(
        ["rate_down_payment", "days_decision", "cnt_payment", "app_coods_perc"],
        ("mean", "sum", "std"),
    ),
    "amt_goods_price": (*DEFAULT_STATISTICS, "first"),
    "hour_appr_process_start": ("max", "mean", "sum"),
    **dict.fromkeys(_ENCODINGS, ("max", "mean", "std")),
}


def cleaned(prior_apps: DataFrame, on_zero: OnZero = "null") -> DataFrame:
    """Replace sentinel day values with null and add the amount ratios."""
    ratios = {
        name: smoothed_ratio(*operands, on_zero) for name, operands in RATIOS.items()
    }
    return apply_cleaning_rules(prior_apps, RULES).withColumns(ratios)


def load_with_outcomes(sources: SourceCatalog) -> DataFrame:
    """Load prior applications with each loan's mean outcome from every outcome table; null if a table is missing."""
    outcomes_df = union_by_name(
        sources.read(table).select(SCHEMAS[table].names) for table in OUTCOME_TABLES
    )
    means_df = outcomes_df.groupBy(LOAN_ID).agg(
        *(avg(outcome).alias(outcome) for outcome in OUTCOME_COLUMNS)
    )
    return attach(sources.read("prior_apps"), LOAN_ID, [means_df])


def compute_mean_encodings(sources: SourceCatalog) -> DataFrame:
    """Compute the mean amounts and outcomes per category value.

    Loans are weighted equally, regardless of how many outcome records they have.
    """
    return encoding.fit_means(
        load_with_outcomes(sources), ENCODED_CATEGORIES, ENCODED_MEASURES
    )


def measured(sources: SourceCatalog, on_zero: OnZero = "null") -> DataFrame:
    """Return cleaned prior applications with mean encodings. Outcomes are joined only to fit the encodings."""
    return _fit_measures(sources, on_zero)(sources.read("prior_apps"))


def _fit_measures(
    sources: SourceCatalog, on_zero: OnZero
) -> Callable[[DataFrame], DataFrame]:
    """Fit mean encodings on all prior applications and return a function that cleans and encodes any subset."""
    mean_lookup = CategoryLookup(
        encoding.to_lookup_format(compute_mean_encodings(sources))
    )
    return lambda df: cleaned(mean_lookup.attach(df, _ENCODINGS, LOAN_ID), on_zero)


def block(
    sources: SourceCatalog, options: FeatureOptions = FeatureOptions()
) -> HistoryBlock:
    raw_df = sources.read("prior_apps")
    jobs = [
        lambda: _fit_measures(sources, options.on_zero),
        lambda: options.indicators(raw_df, get_string_columns(raw_df), taken=SPEC),
    ]
    clean_and_encode, indicators = run_concurrently(sources.spark, jobs)

    def add_measures(df: DataFrame) -> DataFrame:
        return encoding.one_hot_encode(clean_and_encode(df), indicators)

    template = "{slice}_{measure}_{statistic}"
    features = build_features(template, SLICING.slices, SPEC) + build_features(
        template, ["prev"], build_share_spec(indicators)
    )
    return HistoryBlock(raw_df, raw_df, SLICING, features, indicators, add_measures)
