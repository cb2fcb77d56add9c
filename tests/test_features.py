"""Feature tests on small histories with hand-computed expected values."""

from riskloom.features import applicants, balances, credits, instalments
from riskloom.runtime import create_small_dataframe
from riskloom.sources.catalog import SourceCatalog
from tests import tables
from tests.comparison import rows

PAYMENTS_SCHEMA = "row_no bigint, sk_id_curr bigint, sk_id_prev bigint, days_instalment double, amt_payment double"


def test_same_loan_change_is_null_for_interleaved_loans(spark):
    history = [
        (4, 1, 7, -1.0, 10.0),
        (2, 1, 8, -2.0, 50.0),
        (3, 1, 7, -2.0, 30.0),
        (1, 1, 7, None, 35.0),
    ]
    changes_df = instalments.with_payment_changes(
        create_small_dataframe(spark, history, PAYMENTS_SCHEMA)
    )
    result_df = changes_df.select(
        instalments.POSITION, instalments.PAYMENT_CHANGE, instalments.SAME_LOAN_CHANGE
    )
    assert rows(result_df) == [
        (1, None, None),
        (2, 40, None),
        (3, -20, None),
        (4, 5, 5),
    ]


def test_status_rollup_weights_credits_equally(spark):
    reports = [
        (1, 20, -1, "late"),
        (2, 10, 0, "current"),
        (3, 10, -1, "current"),
        (4, 10, -2, "current"),
    ]
    monthly_df = create_small_dataframe(
        spark,
        reports,
        "row_no bigint, sk_id_bureau bigint, months_balance int, status string",
    )
    profiles_df = credits.build_status_profiles(
        monthly_df, statuses=["current", "late"]
    )
    assert rows(profiles_df.select("sk_id_bureau", "mean_status_2mon")) == [
        (10, 0),
        (20, 1),
    ]
    history_df = create_small_dataframe(
        spark,
        [(10, 1), (20, 1), (30, 1), (40, 2)],
        "sk_id_bureau bigint, sk_id_curr bigint",
    )
    rollup_df = credits.aggregate_status_profiles(history_df, profiles_df).select(
        "sk_id_curr", "mean_status_2mon_mean"
    )
    assert rows(rollup_df) == [(1, 0.5), (2, None)]


def test_wide_block_has_one_column_per_feature(spark, awkward_folder):
    sources = SourceCatalog(spark, awkward_folder)
    block_df = balances.loan_block(sources).wide()
    counts_df = sources.read("pos_balance").groupBy("sk_id_curr").count()
    assert rows(block_df.select("sk_id_curr", "pos_count")) == rows(counts_df)


def test_applicant_block_adapts_to_source_schema(spark, tmp_path):
    table = tables.awkward()["train_main"].drop_columns("flag_home_phone")
    for name, value in {
        "FLAG_PHONE": 1,
        "WEEKDAY": "Monday",
        "floors.max": 3.0,
    }.items():
        table = table.append_column(name, [[value] * len(table)])
    applicants_df = applicants.load_clean_applicants(
        SourceCatalog(spark, tables.write({"train_main": table}, tmp_path)),
        ["train_main"],
    )
    block = (
        applicants.ApplicantEncoders.fit(applicants_df)
        .matrix_block(applicants_df, null_category=True)
        .toPandas()
    )
    assert block["application_floors.max"].eq(3).all()
    assert (
        block.application_weekday_Monday.eq(1).all()
        and block.application_weekday_nan.eq(0).all()
    )
    assert block.application_live_mean.gt(0).all()
