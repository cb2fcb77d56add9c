"""Score monitoring reports: feature drift, weight of evidence, AUC confidence intervals and portfolio delinquency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import applicants
from riskloom.functions.names import quoted
from riskloom.operators import metrics
from riskloom.operators.divergence import IS_BASE, VALUE, compute_binned_divergence
from riskloom.plans import portfolio
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import TARGET


def _compute_feature_divergence(df: DataFrame, is_base: Column) -> DataFrame:
    features = [quoted(name) for name in applicants.get_numeric_inputs(df)]
    return compute_binned_divergence(
        df.unpivot(is_base.alias(IS_BASE), features, "feature", VALUE), ["feature"]
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Bin new applicants by each numeric column's training deciles, and compute its population stability index (PSI)."""
    bins = _compute_feature_divergence(
        applicants.load_clean_applicants(SourceCatalog(spark, folder)),
        col(applicants.TABLE_INDEX) == 0,
    )
    return bins.withColumnsRenamed(
        {"base": "train_count", "other": "new_count", "divergence": "stability_index"}
    )


def weight_of_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric column's weight of evidence for repayment by decile, and its information value.

    Unlike AUC, this detects non-monotonic (e.g. U-shaped) relationships.
    """
    bins = _compute_feature_divergence(
        applicants.load_clean_applicants(SourceCatalog(spark, folder), ["train_main"]),
        col(TARGET) == 0,
    )
    renames = {
        "base": "repaid",
        "other": "defaults",
        "log_ratio": "evidence",
        "divergence": "information_value",
    }
    return bins.withColumnsRenamed(renames)


def auc_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each external score's AUC, standard error and 95% confidence interval, to separate change from noise."""
    train_df = SourceCatalog(spark, folder).read("train_main")
    label = col(TARGET).alias(metrics.LABEL)
    scores = train_df.unpivot(
        label, applicants.EXT_SOURCE_COLUMNS, "score_name", metrics.SCORE
    )
    return metrics.compute_auc_intervals(scores, ["score_name"])


def arrears_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly transition rates between delinquency states for loans and cards."""
    return portfolio.compute_roll_rates(
        portfolio.get_monthly_balances(SourceCatalog(spark, folder))
    )


def arrears_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of loans and cards ever over 30 days past due by age, to choose an outcome window."""
    return portfolio.arrears_curves(
        portfolio.get_monthly_balances(SourceCatalog(spark, folder))
    )
