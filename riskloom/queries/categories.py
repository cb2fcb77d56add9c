"""Vocabularies, encodings and category shares for categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from riskloom.features import applicants, balances, credits, prior
from riskloom.features.applicants import ApplicantEncoders
from riskloom.operators import encoding
from riskloom.operators.columns import prefix_columns, union_by_name, get_string_columns
from riskloom.operators.shares import compute_indicator_shares, compute_observed_shares
from riskloom.operators.slices import SLICE
from riskloom.queries import write_and_reload
from riskloom.runtime import new_scratch_path
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, SCHEMAS


def category_vocabulary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each categorical value with its count and both label codes, so training and scoring share one schema."""
    sources = SourceCatalog(spark, folder)
    order_by = (applicants.TABLE_INDEX, "row_id")
    dfs = {
        "applicants": applicants.load_clean_applicants(sources).withColumnRenamed(
            APPLICANT_ID, "row_id"
        )
    }
    for table in (
        "credit_history",
        "credit_history_monthly",
        "prior_apps",
        "pos_balance",
    ):
        sort_keys = {
            applicants.TABLE_INDEX: lit(0),
            "row_id": col(SCHEMAS[table].names[0]),
        }
        dfs[table] = sources.read(table).withColumns(sort_keys)
    values = union_by_name(
        encoding.unpivot_categories(df, get_string_columns(df), order_by).withColumn(
            "source_name", lit(name)
        )
        for name, df in dfs.items()
    )
    return write_and_reload(
        encoding.vocabulary(values, order_by, keys=("source_name", "column_name")),
        "vocabulary",
        output,
    )


def one_hot_applicants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one-hot encodings of the applicant categories that are not label-encoded, and return them in sparse form."""
    applicants_df = applicants.load_clean_applicants(SourceCatalog(spark, folder))
    columns = get_string_columns(
        applicants_df, other_than=applicants.LABEL_ENCODED_COLUMNS
    )
    indicators = encoding.fit_indicators(applicants_df, columns)
    encoded_df = encoding.one_hot_encode(
        applicants_df.select(APPLICANT_ID, *columns), indicators
    ).drop(*columns)
    write_and_reload(
        prefix_columns(encoded_df, applicants.PREFIX, other_than=[APPLICANT_ID]),
        "applicant_indicators",
        output,
    )
    indicator_name = concat(
        lit(applicants.PREFIX), concat_ws("_", *encoding.CATEGORY_KEYS)
    ).alias("indicator")
    return encoding.one_hot_encode_sparse(applicants_df, columns, APPLICANT_ID).select(
        APPLICANT_ID, "position", indicator_name
    )


def credit_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each applicant's external credits by status and type, treating null as a category."""
    history = SourceCatalog(spark, folder).read("credit_history")
    return compute_indicator_shares(
        history, APPLICANT_ID, credits.get_categorical_columns(history)
    )


def prior_category_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each applicant's prior applications by category, omitting zero shares."""
    applications = SourceCatalog(spark, folder).read("prior_apps")
    return compute_observed_shares(
        applications, [APPLICANT_ID], get_string_columns(applications)
    )


def pos_status_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each applicant's loan months in each status, by age bucket and overall."""
    pos_df = balances.with_monthly_measures(
        SourceCatalog(spark, folder).read("pos_balance")
    )
    tagged_df = balances.SLICING.tag(
        pos_df.fillna({"name_contract_status": encoding.NULL_CATEGORY})
    )
    shares = compute_observed_shares(
        tagged_df, [APPLICANT_ID, SLICE], ["name_contract_status"]
    )
    return shares.selectExpr(
        APPLICANT_ID, f"{SLICE} AS bucket", "value AS status", "share"
    )


def group_median_encodings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the exact median income, credit and annuity for each applicant segment."""
    applicants_df = applicants.load_clean_applicants(SourceCatalog(spark, folder))
    medians = encoding.fit_medians(
        applicants_df, applicants.SEGMENT_COLUMNS, applicants.MEDIAN_MEASURES
    )
    return write_and_reload(medians, "medians", output)


def group_mean_encodings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the mean amounts and loan outcomes for each prior-application category."""
    return write_and_reload(
        prior.compute_mean_encodings(SourceCatalog(spark, folder)), "means", output
    )


def encode_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save encoders on the training applications, then reload them to encode the new applications."""
    sources = SourceCatalog(spark, folder)
    path = new_scratch_path(spark, "encoders")
    ApplicantEncoders.fit(
        applicants.load_clean_applicants(sources, ["train_main"])
    ).save(path)
    encoders = ApplicantEncoders.load(spark, path)
    organization_lookups = {
        "organization_position": ("organization_type", encoding.SORTED_CODE),
        "organization_income": ("organization_type", "amt_income_total"),
    }
    batch = encoders.lookup.attach(
        applicants.load_clean_applicants(sources, ["test_main"]),
        organization_lookups,
        APPLICANT_ID,
    )
    batch = encoding.factorize(
        batch, encoders.lookup, ["code_gender", "flag_own_car"], APPLICANT_ID
    )
    return encoders.fill_gaps(applicants.with_score_statistics(batch)).selectExpr(
        APPLICANT_ID,
        "code_gender_code AS gender_code",
        "flag_own_car_code AS car_code",
        "int(organization_position) AS organization_position",
        "organization_income",
        "ext_std",
    )


def sanitize_feature_names(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize the indicator names derived from raw category values, and flag any resulting collisions."""
    sources = SourceCatalog(spark, folder)
    prior_apps = sources.read("prior_apps")
    inputs_by_prefix = {
        "application": (
            applicants.load_applications(sources),
            ["organization_type", "occupation_type", "name_income_type"],
        ),
        "bureau": (sources.read("credit_history"), ["credit_active", "credit_type"]),
        "prev": (prior_apps, get_string_columns(prior_apps)),
    }
    values = union_by_name(
        encoding.unpivot_categories(df, columns).withColumn("prefix", lit(prefix))
        for prefix, (df, columns) in inputs_by_prefix.items()
    )
    return encoding.find_name_collisions(
        values.withColumn("raw_name", concat_ws("_", "prefix", *encoding.CATEGORY_KEYS))
    )
