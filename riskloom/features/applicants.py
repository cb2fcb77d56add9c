"""Applicant features: cleaned current applications with ratios, row-wise statistics and categorical encodings."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, lit

from riskloom.features.catalogue import APPLICANT_BLOCK, PREFIX, MatrixColumn
from riskloom.features.options import FeatureOptions
from riskloom.functions.arithmetic import (
    OnZero,
    as_double,
    days_to_years,
    product,
    ratio,
    smoothed_ratio,
)
from riskloom.functions.names import filter_names, quoted
from riskloom.operators import encoding
from riskloom.operators.cleaning import (
    nullify_if_equal,
    apply_cleaning_rules,
    drop_if_equal,
)
from riskloom.operators.columns import (
    get_numeric_columns,
    prefix_columns,
    require_columns,
    union_by_name,
    get_string_columns,
)
from riskloom.operators.joins import CategoryLookup
from riskloom.operators.rowwise import Family, null_count, with_row_statistics
from riskloom.runtime import run_concurrently, ensure_min_partitions
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.files import Location
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_TABLES, TARGET

# Sentinel day offset that source systems use for "never".
DAYS_SENTINEL = 365243

GENDER_FILTER_RULE = drop_if_equal("code_gender", "XNA")
PLACEHOLDER_RULES = (
    nullify_if_equal("days_last_phone_change", 0),
    nullify_if_equal("name_family_status", "Unknown"),
    nullify_if_equal("organization_type", "XNA"),
    nullify_if_equal("days_employed", DAYS_SENTINEL),
)
CLEANING_RULES = (GENDER_FILTER_RULE, *PLACEHOLDER_RULES)

# Unioned applications are ordered by source table, then by id.
TABLE_INDEX = "table_no"
ROW_ORDER = (TABLE_INDEX, APPLICANT_ID)

EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")
SEGMENT_COLUMNS = (
    "name_contract_type",
    "name_education_type",
    "name_income_type",
    "occupation_type",
    "organization_type",
)
MEDIAN_MEASURES = ("amt_income_total", "amt_credit", "amt_annuity")
SEGMENT_MEDIANS = {
    f"{measure}_median_by_{segment}": (segment, measure)
    for segment in SEGMENT_COLUMNS
    for measure in MEDIAN_MEASURES
}

_EXT_SOURCE_FAMILY = Family(EXT_SOURCE_COLUMNS, ("mean", "min", "max", "std"))
_FLAG_STATISTICS = ("mean", "std", "skew", "kurt")
# Maps each denominator column to its numerator columns.
_RATIOS = {
    "days_birth": (
        "days_employed",
        "days_registration",
        "days_id_publish",
        "obs_30_cnt_social_circle",
        "amt_req_credit_bureau_year",
    ),
    "days_employed": (
        "days_last_phone_change",
        "days_registration",
        "days_id_publish",
        "def_30_cnt_social_circle",
        "amt_req_credit_bureau_year",
        "own_car_age",
    ),
    "cnt_fam_members": (
        "cnt_children",
        "amt_income_total",
        "amt_credit",
        "basementarea_avg",
    ),
    "amt_income_total": ("amt_annuity",),
    "amt_credit": ("amt_income_total", "amt_annuity"),
    "amt_goods_price": ("amt_credit",),
    "obs_60_cnt_social_circle": ("obs_30_cnt_social_circle",),
    "def_60_cnt_social_circle": ("def_30_cnt_social_circle",),
    "nonlivingarea_avg": ("livingarea_avg",),
    "ext_max": ("ext_min",),
}
_SCORE_DIVISORS = ("days_birth", "amt_annuity", "amt_credit")
_REGION_COLUMNS = (
    "region_population_relative",
    "region_rating_client",
    "region_rating_client_w_city",
)
_PRODUCTS = {
    "amt_income_total": ("ext_mean",),
    "amt_goods_price": ("ext_mean",),
    "cnt_children": _REGION_COLUMNS,
    "cnt_fam_members": _REGION_COLUMNS,
}
# Inputs that only feed derived columns and are not features themselves.
_INTERMEDIATE_COLUMNS = (
    "days_birth",
    "amt_req_credit_bureau_hour",
    "flag_mobil",
    "flag_emp_phone",
    "flag_cont_mobile",
    *(f"flag_document_{number}" for number in range(2, 22) if number != 3),
)
_NON_INPUT_COLUMNS = (APPLICANT_ID, TARGET, TABLE_INDEX)


def load_applications(
    sources: SourceCatalog,
    tables: Sequence[str] = APPLICATION_TABLES,
    row_limit: int | None = None,
) -> DataFrame:
    """Union the raw application tables. `row_limit` keeps only the lowest ids of each table, for trial runs."""
    dfs = [
        sources.read(table).withColumn(TABLE_INDEX, lit(index))
        for index, table in enumerate(tables)
    ]
    return union_by_name(
        df if row_limit is None else df.orderBy(APPLICANT_ID).limit(row_limit)
        for df in dfs
    )


def load_clean_applicants(
    sources: SourceCatalog,
    tables: Sequence[str] = APPLICATION_TABLES,
    row_limit: int | None = None,
) -> DataFrame:
    """Load the applications, drop rows with gender "XNA" (null is kept), and replace placeholder values with null."""
    return apply_cleaning_rules(
        load_applications(sources, tables, row_limit), CLEANING_RULES
    )


def get_numeric_inputs(applicants: DataFrame) -> list[str]:
    return get_numeric_columns(applicants, other_than=_NON_INPUT_COLUMNS)


def get_matrix_column_name(input_column: str) -> str:
    """Return the feature matrix column name for a numeric input column."""
    return PREFIX + ("age_years" if input_column == "days_birth" else input_column)


def with_score_statistics(applicants: DataFrame) -> DataFrame:
    """Add `ext_mean`, `ext_min`, `ext_max` and `ext_std`, computed row-wise over the external scores."""
    return with_row_statistics(applicants, {"ext": _EXT_SOURCE_FAMILY})


def _with_derived_columns(
    applicants: DataFrame, input_columns: Sequence[str], on_zero: OnZero
) -> DataFrame:
    """Add the features that depend only on the applicant's own row."""
    # "doc" flags cover submitted documents; "live" flags cover contact details and assets.
    flags = {
        "doc": filter_names(input_columns, ["flag_doc"]),
        "live": filter_names(input_columns, ["flag_"], exclude=["flag_doc", "_flag_"]),
    }
    numeric_columns = get_numeric_inputs(applicants)
    families = {
        name: Family([c for c in flags[name] if c in numeric_columns], _FLAG_STATISTICS)
        for name in flags
    }
    null_counts = {
        f"{name}_nulls": null_count(columns)
        for name, columns in {"ext": EXT_SOURCE_COLUMNS, **flags}.items()
    }
    return with_row_statistics(
        applicants, {"ext": _EXT_SOURCE_FAMILY, **families}
    ).withColumns(null_counts | _build_feature_expressions(on_zero))


def _build_feature_expressions(on_zero: OnZero) -> dict[str, Column]:
    divide = partial(ratio, on_zero=on_zero)
    divide_smoothed = partial(smoothed_ratio, on_zero=on_zero)
    return {
        "age_years": days_to_years("days_birth"),
        "car_to_birth": divide("own_car_age", as_double("days_birth") * 365),
        "amt_credit_over1_cnt_children": divide_smoothed("amt_credit", "cnt_children"),
        **{
            f"ext_mean_over1_{divisor}": divide_smoothed("ext_mean", divisor)
            for divisor in _SCORE_DIVISORS
        },
        **{
            f"{numerator}_over_{divisor}": divide(numerator, divisor)
            for divisor, numerators in _RATIOS.items()
            for numerator in numerators
        },
        **{
            f"{left}_times_{right}": product(left, right)
            for left, right_columns in _PRODUCTS.items()
            for right in right_columns
        },
    }


@dataclass(frozen=True)
class ApplicantEncoders:
    """Encoder state fitted on a set of applicants, so that new rows can be encoded independently of each other.

    Attributes:
        inputs: Data type of each input column seen during fitting.
        lookup: Label codes for each categorical value and medians for each segment.
        ext_std_fill: Mean of `ext_std`, used to impute rows with fewer than two external scores.
    """

    inputs: dict[str, str]
    lookup: CategoryLookup
    ext_std_fill: float | None

    @classmethod
    def fit(cls, applicants: DataFrame) -> "ApplicantEncoders":
        codes, medians, ext_std_fill = run_concurrently(
            applicants.sparkSession,
            [
                lambda: encoding.fit_codes(
                    applicants, get_string_columns(applicants), ROW_ORDER
                ),
                lambda: encoding.fit_medians(
                    applicants, SEGMENT_COLUMNS, MEDIAN_MEASURES
                ),
                lambda: with_score_statistics(applicants.select(*EXT_SOURCE_COLUMNS))
                .agg(avg("ext_std"))
                .first()[0],
            ],
        )
        input_types = {
            name: data_type
            for name, data_type in applicants.dtypes
            if name not in _NON_INPUT_COLUMNS
        }
        return cls(
            input_types,
            CategoryLookup(codes.unionByName(encoding.to_lookup_format(medians))),
            ext_std_fill,
        )

    def save(self, path: str) -> None:
        """Save the encoders to a new directory."""
        lookup_df = self.lookup.figures()
        location = Location(lookup_df.sparkSession, path)
        lookup_df.write.parquet((location / "figures").path)
        (location / "encoders.json").write_text(
            json.dumps({"inputs": self.inputs, "ext_std_fill": self.ext_std_fill})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ApplicantEncoders":
        location = Location(spark, path)
        metadata = json.loads((location / "encoders.json").read_text())
        return cls(
            lookup=CategoryLookup(spark.read.parquet((location / "figures").path)),
            **metadata,
        )

    def block(self, applicants: DataFrame) -> DataFrame:
        """Return the id, the target (if present) and the numeric features."""
        encoded_df = self.encode(applicants)
        return encoded_df.drop(*get_string_columns(encoded_df))

    def matrix_block(
        self, applicants: DataFrame, null_category: bool = False
    ) -> DataFrame:
        """Like `block`, but one-hot encode the string columns that are not label-encoded and prefix feature names."""
        return self.described_block(applicants, FeatureOptions(), null_category)[0]

    def described_block(
        self,
        applicants: DataFrame,
        options: FeatureOptions,
        null_category: bool = False,
        tasks: int | None = None,
    ) -> tuple[DataFrame, list[MatrixColumn]]:
        """Return the `matrix_block` DataFrame and the metadata for each of its features."""
        encoded_df = self.encode(applicants, options.on_zero, tasks)
        string_columns = get_string_columns(encoded_df)
        categories = self.lookup.values()
        one_hot_columns = [
            name for name in string_columns if name not in LABEL_ENCODED_COLUMNS
        ]
        indicators = encoding.build_indicators(
            categories,
            one_hot_columns,
            encoded_df.columns,
            null_category,
            options.max_indicators,
        )
        columns = [
            MatrixColumn(PREFIX + name, APPLICANT_BLOCK, name)
            for name in get_numeric_inputs(encoded_df)
        ]
        columns += [
            MatrixColumn(
                PREFIX + indicator.name,
                APPLICANT_BLOCK,
                indicator.column,
                indicator.value,
            )
            for indicator in indicators
        ]
        return (
            prefix_columns(
                encoding.one_hot_encode(encoded_df, indicators).drop(*string_columns),
                PREFIX,
                (APPLICANT_ID, TARGET),
            ),
            columns,
        )

    def encode(
        self, applicants: DataFrame, on_zero: OnZero = "null", tasks: int | None = None
    ) -> DataFrame:
        """Like `block`, but keep the string columns. Raises an error if an input column is missing.

        If `tasks` is set, rows are hash-partitioned by id into that many partitions before features are computed.
        """
        require_columns(
            applicants.columns, [APPLICANT_ID, *self.inputs], "The batch of applicants"
        )
        passthrough_columns = [
            name for name in (APPLICANT_ID, TARGET) if name in applicants.columns
        ]
        df = applicants.selectExpr(*map(quoted, [*passthrough_columns, *self.inputs]))
        df = (
            df.repartition(tasks, APPLICANT_ID)
            if tasks
            else ensure_min_partitions(df, APPLICANT_ID)
        )
        df = encoding.factorize(
            self.lookup.attach(df, SEGMENT_MEDIANS, APPLICANT_ID),
            self.lookup,
            LABEL_ENCODED_COLUMNS,
            APPLICANT_ID,
        )
        return self.fill_gaps(
            _with_derived_columns(df, list(self.inputs), on_zero)
        ).drop(*_INTERMEDIATE_COLUMNS)

    def fill_gaps(self, applicants: DataFrame) -> DataFrame:
        """Impute null `ext_std` values with the fitted mean."""
        return applicants.withColumn(
            "ext_std", coalesce("ext_std", lit(self.ext_std_fill))
        )
