"""Approximate versions of the exact queries, for frequent checks on very large tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import applicants
from riskloom.features.applicants import EXT_SOURCE_COLUMNS
from riskloom.operators import encoding, sketches
from riskloom.operators.metrics import SCORE
from riskloom.plans import audits
from riskloom.queries.rankings import MAIN_SCORE
from riskloom.runtime import create_small_dataframe
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID, TARGET


def approx_median_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the segment medians with a rank error of at most 0.1%."""
    applicants_df = applicants.load_clean_applicants(SourceCatalog(spark, folder))
    return encoding.fit_approx_medians(
        applicants_df, applicants.SEGMENT_COLUMNS, applicants.MEDIAN_MEASURES
    )


def approx_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the percentile rank of the main external score to within 0.005."""
    scores = applicants.load_applications(SourceCatalog(spark, folder)).select(
        APPLICANT_ID, col(MAIN_SCORE).alias(SCORE)
    )
    return sketches.approx_percentile_rank(scores, SCORE)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each external score's AUC, with guaranteed lower and upper bounds at most 0.01 apart."""
    score_names_df = create_small_dataframe(
        spark, [(name,) for name in EXT_SOURCE_COLUMNS], "score_name string"
    )
    auc_df = sketches.approx_auc(
        SourceCatalog(spark, folder).read("train_main"), EXT_SOURCE_COLUMNS, TARGET
    )
    return score_names_df.join(auc_df, "score_name", "left").fillna(
        0, ["positives", "negatives"]
    )


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the main external score's ROC curve with 101 points, regardless of input size."""
    return sketches.approx_roc_curve(
        SourceCatalog(spark, folder).read("train_main"), MAIN_SCORE, TARGET
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct applicant, credit and loan counts per history table, to size a feature build."""
    return audits.estimate_key_cardinality(SourceCatalog(spark, folder))
