"""Corpus pipeline from raw documents to token ids: quality filtering, exact and near deduplication, mixing, encoding.

Every stage takes a Spark session, the output of the previous stage, and the input table directory. All stages but the
last preserve the input schema. Null texts are treated as empty and dropped by the first stage. Null ids, languages and
sources are treated as regular values. Duplicate rows are reduced to one by the second stage.
Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom import __version__
from riskloom.llm import exact_dedup, mixing, quality_rules, queries, simhash
from riskloom.llm.pieces import PieceModel
from riskloom.runtime import new_scratch_path
from riskloom.sources.files import Location
from riskloom.sources.stored import fingerprint


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside the perplexity range for their language."""
    return quality_rules.drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (SimHash Hamming distance <= 3)."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Repeated documents keep their id."""
    return mixing.mix_corpus(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, returning `doc_id`, `ids`, `n_tokens` and `round_trip` for each input row."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage as Parquet to a new directory in `<output>/<name>`.

    `output` defaults to a new path in the shared scratch directory. Rerunning with the same `output` resumes the run:
    stages with a `_SUCCESS` marker are reused unless the documents or the tokenizer have changed.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir)
    version = fingerprint(
        __version__,
        Location(spark, f"{sf_dir}/documents.parquet").version(),
        PieceModel.load(),
    )
    for name, stage in STAGES:
        stage_dir = Location(spark, f"{output_dir}/{name}")
        version = fingerprint(version, name)
        if success_markers := stage_dir.glob(f"{version}-*/_SUCCESS"):
            path = f"{stage_dir.path}/{success_markers[0].removesuffix('/_SUCCESS')}"
        else:
            path = f"{stage_dir.path}/{version}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")
        docs = spark.read.parquet(path)
    return docs
