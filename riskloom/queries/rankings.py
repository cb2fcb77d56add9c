"""Ranks, metrics and curves for the external scores, which are the baseline for any model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from riskloom.features import applicants
from riskloom.features.applicants import EXT_SOURCE_COLUMNS
from riskloom.model.settings import FOLD_COUNT, SEED
from riskloom.operators import metrics, ranking
from riskloom.operators.cleaning import apply_cleaning_rules
from riskloom.operators.encoding import CATEGORY_KEYS, unpivot_categories
from riskloom.operators.metrics import LABEL, SCORE
from riskloom.operators.ranking import FOLD, PCT_RANK
from riskloom.plans import studies
from riskloom.queries import write_and_reload
from riskloom.runtime import run_concurrently, new_scratch_path, create_small_dataframe
from riskloom.sources import score_file
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, TARGET

# This external score is populated for nearly every applicant.
MAIN_SCORE = "ext_source_2"


def _load_main_score(sources: SourceCatalog) -> DataFrame:
    """Load training applications with `score` and `label`. Folds are assigned by ID, as the scores are pretrained."""
    fold = (pmod(APPLICANT_ID, lit(FOLD_COUNT)) + 1).cast("int")
    return sources.read("train_main").withColumns(
        {FOLD: fold, SCORE: col(MAIN_SCORE), LABEL: col(TARGET)}
    )


def _compute_metrics_by_score_and_fold(sources: SourceCatalog) -> DataFrame:
    scores = _load_main_score(sources).unpivot(
        [FOLD, LABEL], EXT_SOURCE_COLUMNS, "score_name", SCORE
    )
    return metrics.ranking_metrics(
        metrics.with_pooled_fold(scores), ["score_name", FOLD]
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign labelled applicants to five seeded, shuffled folds, stratified to preserve the default rate."""
    labelled_df = (
        applicants.load_clean_applicants(SourceCatalog(spark, folder), ["train_main"])
        .select(APPLICANT_ID, TARGET)
        .dropna()
    )
    return ranking.stratified_folds(labelled_df, APPLICANT_ID, TARGET, FOLD_COUNT, SEED)


def percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact percentile rank of the main external score across all applications."""
    scores = applicants.load_applications(SourceCatalog(spark, folder)).select(
        APPLICANT_ID, col(MAIN_SCORE).alias(SCORE)
    )
    return ranking.percentile_rank(scores, APPLICANT_ID, SCORE)


def rank_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blend the three external scores into one ranking by averaging their percentile ranks."""
    scores = applicants.load_applications(SourceCatalog(spark, folder)).unpivot(
        APPLICANT_ID, EXT_SOURCE_COLUMNS, "score_name", SCORE
    )
    return ranking.rank_blend(scores, APPLICANT_ID, SCORE, "score_name")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact AUC of each external score, per fold and pooled."""
    metrics_df = _compute_metrics_by_score_and_fold(SourceCatalog(spark, folder))
    return metrics_df.select("score_name", FOLD, "positives", "negatives", "auc")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact average precision of each external score, per fold and pooled."""
    metrics_df = _compute_metrics_by_score_and_fold(SourceCatalog(spark, folder))
    return metrics_df.select(
        "score_name", FOLD, "row_count", "positives", "average_precision"
    )


def fold_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each score's pooled metrics and their variation across folds."""
    pairs = [
        (score, metric) for score in EXT_SOURCE_COLUMNS for metric in metrics.METRICS
    ]
    pairs_df = create_small_dataframe(spark, pairs, "score_name string, metric string")
    summary = metrics.summarize_folds(
        _compute_metrics_by_score_and_fold(SourceCatalog(spark, folder)), ["score_name"]
    )
    return pairs_df.join(summary, pairs_df.columns, "left").fillna({"fold_count": 0})


def roc_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ROC curve points, per fold and pooled, with each curve's AUC."""
    scored_df = metrics.with_pooled_fold(_load_main_score(SourceCatalog(spark, folder)))
    return write_and_reload(metrics.roc_curve(scored_df, [FOLD]), "roc_curve")


def precision_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all precision-recall curve points, per fold and pooled."""
    scored_df = metrics.with_pooled_fold(_load_main_score(SourceCatalog(spark, folder)))
    return write_and_reload(
        metrics.precision_recall_curve(scored_df, [FOLD]), "precision_recall_curve"
    )


def segment_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the default rate and the main score's AUC within each applicant segment."""
    scored_df = unpivot_categories(
        _load_main_score(SourceCatalog(spark, folder)),
        applicants.SEGMENT_COLUMNS,
        keep=[SCORE, LABEL],
    )
    metrics_df = metrics.ranking_metrics(scored_df, CATEGORY_KEYS)
    return metrics_df.selectExpr(
        *CATEGORY_KEYS, "row_count", "positives / row_count AS default_rate", "auc"
    )


def risk_decile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the default rate and captured defaults by risk decile, for choosing an approval threshold."""
    return metrics.compute_risk_deciles(_load_main_score(SourceCatalog(spark, folder)))


def feature_auc_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application column, to find candidates for the drop list."""
    return studies.screen_features(
        apply_cleaning_rules(
            SourceCatalog(spark, folder).read("train_main"),
            applicants.PLACEHOLDER_RULES,
        )
    )


def history_signal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the predictive power and applicant coverage of one aggregate from each history table."""
    return studies.history_signals(SourceCatalog(spark, folder))


def score_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the new applications' percentile ranks by the main external score, and return the reloaded file."""
    sources = SourceCatalog(spark, folder)
    auc, ranks = run_concurrently(
        spark,
        [
            lambda: metrics.ranking_metrics(_load_main_score(sources)).first().auc,
            lambda: ranking.percentile_rank(
                sources.read("test_main"), APPLICANT_ID, MAIN_SCORE
            ),
        ],
    )
    scores = ranks.withColumnRenamed(PCT_RANK, TARGET)
    path = score_file.write_score_file(
        scores, new_scratch_path(spark, "scores"), auc, SEED
    )
    metadata_columns = {
        "auc_tag": lit(score_file.auc_tag(auc)),
        "output_name": lit(path.rpartition("/")[2]),
    }
    return score_file.read_score_file(spark, path).withColumns(metadata_columns)
