import os
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.kneser_ney import map_scored
from riskloom.runtime import get_shared_folder
from tests.llm import corpus


def get_file_sizes(folders):
    sizes = {}
    for folder, _, names in (entry for root in folders for entry in os.walk(root)):
        for name in names:
            with suppress(FileNotFoundError):
                sizes[folder, name] = os.path.getsize(os.path.join(folder, name))
    return sizes


def measure_peak_disk_usage(spark, job):
    """Run a job and return its result and the peak combined size, in bytes, of its shuffle and shared files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    folders = [get_shared_folder(spark), *local_dirs]
    peak_bytes = 0
    existing_files = get_file_sizes(folders)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while wait([future], timeout=0.1).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for path, size in get_file_sizes(folders).items()
                    if path not in existing_files
                ),
            )
    return future.result(), peak_bytes


def collect_log_scores(documents, **options):
    def to_score_table(scored):
        return pa.table(
            [scored.rows["doc_id"], *scored[-2:]], ["doc_id", "words", "shapes"]
        )

    scores_df = map_scored(
        documents, to_score_table, "doc_id long, words double, shapes double", **options
    )
    return np.array(sorted(scores_df.collect()))


def test_sharding_preserves_scores_with_bounded_disk_usage(spark, tmp_path):
    texts = [
        corpus.prose(seed % 1400, 1000) for seed in range(1500)
    ] + corpus.EDGE_CASE_TEXTS
    corpus_size = sum(len(text or "") for text in texts)
    documents = spark.read.parquet(
        f"{corpus.write(tmp_path, documents=corpus.table(texts))}/documents.parquet"
    )
    scores, peak_bytes = measure_peak_disk_usage(
        spark, lambda: collect_log_scores(documents, shard_bytes=corpus_size // 20)
    )
    assert scores == pytest.approx(collect_log_scores(documents), rel=1e-12)
    assert peak_bytes < 2 * corpus_size
