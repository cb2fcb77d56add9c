"""A document quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text statistics. Its covariance is shrunk towards the pooled
covariance and a diagonal matrix, then factorised once. The score is the sigmoid of the difference between the two
log-densities. Spark aggregates the moments of all labelled rows, so fitting needs no sampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.llm.frames import doc_id, make_text_udf, ensure_parallelism, text
from riskloom.llm.hashing import chain
from riskloom.llm.texts import (
    SPACE,
    TokenizedTexts,
    segment_counts,
    is_any_of,
    is_between,
    is_letter,
    count_total_and_duplicate_lines,
)

COVARIANCE_POOLING = 0.05
RIDGE = 0.02
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_MIN_VARIANCE = 1e-4
_MOMENTS_SCHEMA = "label int, cell int, total double"


def with_statistics(documents: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` feature array for each input row. Features depend only on the text."""
    texts = ensure_parallelism(documents.select(doc_id(), text()))
    return texts.select(
        "doc_id",
        make_text_udf(_compute_statistics, "array<double>")("text").alias("statistics"),
    )


@dataclass(frozen=True)
class Gaussian:
    """The parameters of one class: its mean, the Cholesky factor of its covariance, and its log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density plus the log prior, omitting the constant shared by all classes."""
        mahalanobis = np.square(
            np.linalg.solve(self.factor, (features - self.mean).T)
        ).sum(axis=0)
        return self.log_prior - np.log(self.factor.diagonal()).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        labels: DataFrame,
        pooling: float = COVARIANCE_POOLING,
        ridge: float = RIDGE,
    ):
        """Fit on the output of `with_statistics`, joined on `doc_id` to the `labels` with a `quality` of 0 or 1.

        `pooling` shrinks each class covariance towards the pooled covariance, and `ridge` then shrinks it towards the
        overall variances. Other labels and null ids are ignored, and labels are deduplicated. An empty class falls
        back to the overall mean and covariance with a small prior, so without any labels every score is 0.5.
        """
        if not (0 <= pooling <= 1 and 0 < ridge <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and ridge above 0 and at most 1"
            )
        valid_labels = labels.where(col("quality").isin(0, 1)).select(
            doc_id(), col("quality").cast("int").alias("label")
        )
        examples = features_df.join(valid_labels.distinct(), "doc_id").select(
            "label", "statistics"
        )
        dim = len(STATISTIC_NAMES) + 1
        moments = np.zeros((2, dim * dim))
        totals = (
            examples.mapInArrow(_compute_moments, _MOMENTS_SCHEMA)
            .groupBy("label", "cell")
            .sum("total")
        )
        for label, cell, total in totals.collect():
            moments[label, cell] = total
        moments = moments.reshape(2, dim, dim)

        counts = moments[:, 0, 0]
        overall_stats = _mean_and_covariance(moments.sum(axis=0))
        class_stats = [
            (
                _mean_and_covariance(class_moments)
                if class_moments[0, 0]
                else overall_stats
            )
            for class_moments in moments
        ]
        pooled = sum(
            count * covariance for count, (_, covariance) in zip(counts, class_stats)
        ) / max(counts.sum(), 1)
        diagonal = np.diag(np.maximum(overall_stats[1].diagonal(), _MIN_VARIANCE))
        gaussians = []
        for count, (mean, covariance) in zip(counts, class_stats):
            # A small class gives an unreliable covariance estimate, so shrink it further towards both targets.
            min_shrinkage = dim / (count + dim)
            pooled_weight = max(pooling, min_shrinkage)
            diagonal_weight = max(ridge, min_shrinkage / 2)
            covariance = (1 - pooled_weight) * covariance + pooled_weight * pooled
            covariance = (1 - diagonal_weight) * covariance + diagonal_weight * diagonal
            gaussians.append(
                Gaussian(
                    mean,
                    np.linalg.cholesky(covariance),
                    np.log((count + 1) / (counts.sum() + 2)),
                )
            )
        return cls(*gaussians)

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that `quality` is 1. Empty texts are scored too, and equal texts get equal scores."""

        @arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            features = _to_matrix(rows)
            return pa.array(
                (
                    1
                    + np.tanh(
                        (
                            self.good.log_density(features)
                            - self.poor.log_density(features)
                        )
                        / 2
                    )
                )
                / 2
            )

        return predict_probability(statistics)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    """Compute log-transformed sizes, and ratios with the variance-stabilising arcsine square root transform."""
    words = TokenizedTexts(texts)
    data = words.data
    hashes = words.hashes()
    word_lengths = np.diff(words.bounds) - 1
    char_counts = np.diff(words.offsets) - words.counts
    line_counts, duplicate_line_counts = count_total_and_duplicate_lines(texts)
    letters = is_letter(data)
    digits = is_between(data, "0", "9")
    punctuation = is_any_of(data, ".,;:?'\"()-")
    doc_word_hashes = chain(words.owners().astype(np.uint64), hashes)

    char_flags = (
        is_between(data, "A", "Z"),
        digits,
        punctuation,
        ~(letters | digits | punctuation | (data == SPACE)),
    )
    word_flags = (
        word_lengths <= 3,
        ~(letters[words.bounds[:-1]] | letters[words.bounds[1:] - 2]),
        np.diff(doc_word_hashes, prepend=np.uint64(0)) == 0,
        words.in_repeated_windows(hashes, 1),
        words.in_repeated_windows(hashes, 3),
    )
    sizes = (
        words.counts,
        char_counts / np.maximum(words.counts, 1),
        words.counts / np.maximum(line_counts, 1),
    )
    ratios = (
        *(
            segment_counts(flags, words.offsets) / np.maximum(char_counts, 1)
            for flags in char_flags
        ),
        *(
            segment_counts(flags, words.first) / np.maximum(words.counts, 1)
            for flags in word_flags
        ),
        duplicate_line_counts / np.maximum(line_counts, 1),
    )
    matrix = np.concatenate([np.log1p(sizes), np.arcsin(np.sqrt(ratios))]).T
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES), matrix.ravel()
    )


def _to_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES))


def _compute_moments(batches):
    """Sum the outer products of (1, statistics) per class, giving its count, sums and second moments in one matrix."""
    dim = len(STATISTIC_NAMES) + 1
    totals = np.zeros((2, dim, dim))
    for batch in batches:
        features = np.insert(_to_matrix(batch["statistics"]), 0, 1.0, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            totals[label] += class_features.T @ class_features
    labels, cells = np.divmod(np.arange(totals.size, dtype=np.int32), dim * dim)
    yield pa.record_batch({"label": labels, "cell": cells, "total": totals.ravel()})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )
