"""Train on application data only, and score later batches with the saved encoders and models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import applicants
from riskloom.features.applicants import ApplicantEncoders
from riskloom.model.ensemble import PREDICTION, FoldModels
from riskloom.model.examples import TrainingSet
from riskloom.model.settings import FOLD_COUNT, SEED, TrainingSettings
from riskloom.operators.cleaning import apply_cleaning_rules
from riskloom.operators.ranking import percentile_rank
from riskloom.runtime import checkpoint
from riskloom.sources.catalog import SourceCatalog
from riskloom.sources.schemas import APPLICANT_ID


@dataclass(frozen=True)
class Scorecard:
    """Per-fold models and their feature lists, with the encoders that derive those features from an application."""

    encoders: ApplicantEncoders
    models: FoldModels

    @classmethod
    def train(
        cls,
        sources: SourceCatalog,
        folder: str,
        preset: int | TrainingSettings = 0,
        fold_count: int = FOLD_COUNT,
        seed: int = SEED,
    ) -> "Scorecard":
        """Fit encoders and models on the training applications, and save both to a new folder."""
        applicants_df = applicants.load_clean_applicants(sources, ["train_main"])
        encoders = ApplicantEncoders.fit(applicants_df)
        encoders.save(f"{folder}/encoders")
        training_set = TrainingSet(
            encoders.matrix_block(applicants_df), fold_count, seed
        )
        return cls(
            encoders, FoldModels.train(training_set, preset, folder=f"{folder}/models")
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorecard":
        models = FoldModels.load(spark, f"{folder}/models")
        return cls(ApplicantEncoders.load(spark, f"{folder}/encoders"), models)

    def predict(self, applications: DataFrame) -> DataFrame:
        """Predict each raw application's default probability, independently of the batch. Fails on a missing column."""
        features = self.encoders.matrix_block(
            apply_cleaning_rules(applications, applicants.CLEANING_RULES)
        )
        return self.models.predict(features).select(APPLICANT_ID, PREDICTION)

    def rank(self, applications: DataFrame) -> DataFrame:
        """Run `predict` and add each prediction's percentile rank within the batch as `pct_rank`."""
        return percentile_rank(
            checkpoint(self.predict(applications)), APPLICANT_ID, PREDICTION
        )
