"""Rule-based quality filters on length, repetition, and a per-language n-gram perplexity band.

Lists, templates and keyword stuffing have much lower perplexity than prose, and garbled text much higher. Each
language's band is centred on the median log perplexity of its documents and extends a number of robust standard
deviations to each side. A short text's perplexity is averaged over few tokens, so its band is wider.

A list of rare words can have the same perplexity as prose, but its word shapes still follow a regular pattern.
Word-shape perplexity is therefore checked against a similar band.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.frames import identity, releasing_shuffles, ensure_parallelism, text
from riskloom.llm.kneser_ney import ScoredBlock, map_scored
from riskloom.llm.texts import (
    segment_counts,
    is_any_of,
    count_total_and_duplicate_lines,
)
from riskloom.operators.joins import broadcast_or_salted_join
from riskloom.runtime import checkpoint

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_COLUMNS = ("perplexity", "shape_perplexity")

_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 5
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE = 0.6745


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    `band` is the number of standard deviations allowed below and above the median, and `bands` overrides it per
    language. The band stops narrowing at `settled_tokens` tokens, where the standard deviation has a floor of
    `min_deviation`. If fewer than `min_documents` in a language pass the basic rules, its median and deviation are
    shrunk towards those pooled over all languages.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    band: tuple[float, float] = (5.0, 6.0)
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    settled_tokens: int = 200
    min_deviation: float = 0.1
    min_documents: int = 20


def apply_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Return the `doc_id`, counts and rule results for each row of `documents`, which must also have a `lang` column.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (lines with a word that
    duplicate an earlier line) and `n_repeat_words` (words in repeated five-word windows). `base_failed` flags too few
    words or too much repetition. `kept` additionally requires `perplexity` to be between `min_perplexity` and
    `max_perplexity`, and likewise for `shape_perplexity`. The bounds are null only if all rows are `base_failed`. The
    language model is trained on `training`, which defaults to `documents`.

    A null language is treated as a separate language. A null or empty text has no words and fails. Duplicate rows are
    each counted and get the same result. Empty input returns no rows.
    """
    result_columns = (
        "base_failed",
        "kept",
        *(
            f"{prefix}{name}"
            for name in PERPLEXITY_COLUMNS
            for prefix in ("", "min_", "max_")
        ),
    )
    return _evaluate_rules(documents, rules, training).select(
        "identity.doc_id", *COUNT_COLUMNS, *result_columns
    )


def drop_rejected(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with their columns unchanged."""
    rejected_df = (
        _evaluate_rules(documents, rules, training)
        .where("NOT kept")
        .select("identity", "language")
    )
    keyed_df = documents.select(
        struct("*").alias("row"), identity(), _language_join_key()
    )
    return keyed_df.join(rejected_df, rejected_df.columns, "left_anti").select("row.*")


def _language_join_key() -> Column:
    """Hash the language into a null-safe join key."""
    return xxhash64(col("lang").cast("string")).alias("language")


def _evaluate_rules(
    documents: DataFrame, rules: QualityRules, training: DataFrame | None
) -> DataFrame:
    widths = lit(list(map(float, rules.band)))
    for lang, band in rules.bands.items():
        widths = when(col("lang") == lang, lit(list(map(float, band)))).otherwise(
            widths
        )
    texts = ensure_parallelism(
        documents.select(
            identity(), _language_join_key(), widths.alias("widths"), text()
        )
    )
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
    ]
    schema = ", ".join(
        [
            *passthrough_fields,
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in PERPLEXITY_COLUMNS),
        ]
    )
    metrics_df = map_scored(
        texts,
        _compute_metrics,
        schema,
        None if training is None else ensure_parallelism(training.select(text())),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    with releasing_shuffles(documents.sparkSession):
        results_df = checkpoint(
            metrics_df.withColumns({"base_failed": base_failed, "kept": ~base_failed})
        )
    for name in PERPLEXITY_COLUMNS:
        results_df = _with_band(results_df, name, rules)
    return results_df


def _with_band(metrics_df: DataFrame, name: str, rules: QualityRules) -> DataFrame:
    """Exponentiate the log perplexity in column `name`, add its bounds, and set `kept` to false outside them."""
    log_perplexity = col(name)
    length_factor = sqrt(
        rules.settled_tokens / least(col("n_words") + 1, lit(rules.settled_tokens))
    )
    median_df = _with_median(metrics_df, log_perplexity, "centre", rules)
    deviation_df = _with_median(
        median_df,
        F.abs(log_perplexity - col("own_centre")) / length_factor,
        "deviation",
        rules,
    )
    robust_std = (
        greatest(col("deviation") / _MAD_SCALE, lit(rules.min_deviation))
        * length_factor
    )
    lower = col("centre") - col("widths")[0] * robust_std
    upper = col("centre") + col("widths")[1] * robust_std
    return deviation_df.withColumns(
        {
            "kept": col("kept") & log_perplexity.between(lower, upper),
            name: exp(log_perplexity),
            f"min_{name}": exp(lower),
            f"max_{name}": exp(upper),
        }
    ).select(*metrics_df.columns, f"min_{name}", f"max_{name}")


def _with_median(
    metrics_df: DataFrame, value: Column, name: str, rules: QualityRules
) -> DataFrame:
    """Add `own_<name>`, the per-language median of `value` over the rows that pass the basic rules.

    Also add `name`, that median shrunk towards the pooled median in proportion to the shortfall from `min_documents`.

    Spark's median counts each distinct value, with map-side partial aggregation. The values are logarithms rounded to
    three decimal places, so each language has only a few thousand distinct ones regardless of its row count.
    """
    passed_df = metrics_df.where("NOT base_failed")
    median = F.median(F.round(value, 3))
    pooled_median = lit(passed_df.agg(median).first()[0]).cast("double")
    weight = count("*") / greatest(count("*"), lit(rules.min_documents))
    shrunk_median = weight * median + (1 - weight) * pooled_median
    medians_df = passed_df.groupBy("language").agg(
        median.alias(f"own_{name}"), shrunk_median.alias(name)
    )
    return broadcast_or_salted_join(
        metrics_df, medians_df, ["language"], "left", "identity"
    ).withColumn(name, coalesce(name, pooled_median))


def _compute_metrics(block: ScoredBlock) -> pa.Table:
    rows, words, hashes, *log_perplexities = block
    continuation_bytes = segment_counts(words.data & 0xC0 == 0x80, words.offsets)
    counts = [
        words.counts,
        np.diff(words.offsets) - words.counts - continuation_bytes,
        segment_counts(is_any_of(words.data, _SYMBOLS), words.offsets),
        count_total_and_duplicate_lines(rows["text"])[1],
        segment_counts(words.in_repeated_windows(hashes, _REPEAT_WINDOW), words.first),
    ]
    passthrough = rows.drop_columns("text")
    return pa.table(
        [*passthrough.columns, *counts, *log_perplexities],
        [*passthrough.column_names, *COUNT_COLUMNS, *PERPLEXITY_COLUMNS],
    )
