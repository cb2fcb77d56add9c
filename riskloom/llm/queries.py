"""Queries that apply each corpus operator to a full table, given a Spark session and a folder of Parquet tables.

The `_SQL` constants are DuckDB reference queries for the results, or their leading columns. Tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from riskloom.llm import (
    exact_dedup,
    html_text,
    mixing,
    pieces,
    quality_rules,
    repeats,
    simhash,
)
from riskloom.llm.katz import KatzModel
from riskloom.llm.quality_classifier import QualityModel, with_statistics
from riskloom.runtime import checkpoint

SOURCE_WEIGHTS = (1, 2, 3)
MIN_GOOD_SCORE = 0.7


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = html_text.extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with sources weighted 1, 2, 3, 1, 2... in name order."""
    documents = read_table(spark, folder)
    plan = mixing.build_mixing_plan(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    return repeats.remove_repeated_substrings(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicates(read_table(spark, folder))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, its perplexity, and whether it passes the rules."""
    return quality_rules.apply_rules(read_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained with 1/7 of the documents held out."""
    documents = read_table(spark, folder)
    held_out = _is_held_out(7)
    model = KatzModel.fit(documents.where(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality, from a classifier trained with 1/4 of the labels held out."""
    features_df = checkpoint(with_statistics(read_table(spark, folder)))
    held_out = _is_held_out(4)
    model = QualityModel.fit(
        features_df, read_table(spark, folder, "labels").where(~held_out)
    )
    scores = features_df.select(
        "doc_id", held_out, model.score("statistics").alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= MIN_GOOD_SCORE).cast("int"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether the ids round-trip to its text."""
    return encode_documents(read_table(spark, folder))


def encode_documents(documents: DataFrame) -> DataFrame:
    """Compute the `piece_ids` result for any DataFrame of documents, with one output row per input row."""
    encoded_df = pieces.encode(
        documents.select("doc_id", "text"), pieces.PieceModel.load(), check="round_trip"
    )
    return encoded_df.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.exact_duplicates(read_table(spark, folder))


def _is_held_out(num_buckets: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % num_buckets)
        .eqNullSafe(2)
        .alias("held_out")
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""
