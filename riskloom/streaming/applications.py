"""Streaming feature enrichment and scoring of applications. Results do not depend on micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame

from riskloom.features import applicants, credits, instalments
from riskloom.functions.arithmetic import ratio
from riskloom.model.ensemble import FoldModels
from riskloom.model.examples import TrainingSet
from riskloom.model.settings import TrainingSettings
from riskloom.operators import encoding
from riskloom.operators.cleaning import apply_cleaning_rules
from riskloom.operators.joins import CategoryLookup, attach
from riskloom.operators.slices import Feature
from riskloom.plans.studies import numeric_applications
from riskloom.runtime import run_concurrently
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.stored import StoredTable
from riskloom.streaming.job import StreamJob


def _load_or_build_lookup_tables(
    sources: SourceCatalog, folder: str
) -> list[DataFrame]:
    """Return the occupation income, debt and arrears lookups, built only once for consistency across restarts."""

    def build_incomes() -> DataFrame:
        train_df = applicants.load_clean_applicants(sources, ["train_main"])
        return encoding.fit_medians(train_df, ["occupation_type"], ["amt_income_total"])

    def build_debts() -> DataFrame:
        active_debt = Feature("active_debt", "active", "amt_credit_sum_debt", "sum")
        return credits.SLICING.wide(sources.read("credit_history"), [active_debt])

    def build_arrears() -> DataFrame:
        return instalments.summarize_payments(
            sources.read("inst_records"),
            [Feature("dpd_max_365day", "365day", "dpd", "max")],
        )

    builders = {
        "incomes": build_incomes,
        "debts": build_debts,
        "arrears": build_arrears,
    }
    tables = {name: StoredTable(sources.spark, f"{folder}/{name}") for name in builders}
    return run_concurrently(
        sources.spark,
        [partial(tables[n].reuse_or_build, "fitted", builders[n]) for n in builders],
    )


def enrichment(
    applications_df: DataFrame, sources: SourceCatalog, folder: str
) -> StreamJob:
    """Build a streaming job that appends a feature row for each incoming application to `<folder>/features`."""
    incomes_df, *history_dfs = _load_or_build_lookup_tables(sources, folder)
    income_lookup = CategoryLookup(encoding.to_lookup_format(incomes_df))
    table = StoredTable(sources.spark, f"{folder}/features")

    def enrich_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = income_lookup.attach(
            batch_df,
            {"occupation_income": ("occupation_type", "amt_income_total")},
            APPLICANT_ID,
        )
        # A left join cannot broadcast its left side, so first semi-join the history tables to the batch's applicants.
        filtered_dfs = [
            history_df.join(batch_df, APPLICANT_ID, "left_semi")
            for history_df in history_dfs
        ]
        features_df = attach(
            applicants.with_score_statistics(enriched_df), APPLICANT_ID, filtered_dfs
        ).select(
            APPLICANT_ID,
            ratio("amt_annuity", "amt_credit").alias("annuity_rate"),
            "ext_mean",
            "occupation_income",
            "active_debt",
            ratio("active_debt", "amt_credit").alias("debt_to_credit"),
            "dpd_max_365day",
        )
        table.append(features_df, label)

    return StreamJob(
        apply_cleaning_rules(applications_df, applicants.CLEANING_RULES),
        folder,
        table,
        enrich_batch,
    )


def scoring(
    applications_df: DataFrame,
    sources: SourceCatalog,
    folder: str,
    preset: int | TrainingSettings = 0,
) -> StreamJob:
    """Build a streaming job that appends each incoming application's default probability to `<folder>/scores`.

    The fold models are trained on the numeric application columns and saved to `<folder>/models` before the
    stream first starts. Restarts load the saved models.
    """
    spark = sources.spark
    model_folder = f"{folder}/models"
    if not FoldModels.are_stored(spark, model_folder):
        training_set = TrainingSet(numeric_applications(sources))
        FoldModels.train(training_set, preset, folder=model_folder)
    scores_df = FoldModels.load(spark, model_folder).predict(
        apply_cleaning_rules(applications_df, [applicants.GENDER_FILTER_RULE])
    )
    table = StoredTable(spark, f"{folder}/scores")
    return StreamJob(scores_df, folder, table, table.append)
