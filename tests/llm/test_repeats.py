import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.suffix_sort import multikey_quicksort
from tests.llm import corpus


def remove_repeats_brute_force(texts, window):
    """Yield each text's removed spans and remaining bytes, computed by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[i : i + window]) for i in range(len(data) - window + 1)]
        for data in encoded
    ]
    hash_counts = Counter(key for doc_hashes in hashes_by_doc for key in doc_hashes)
    for data, doc_hashes in zip(encoded, hashes_by_doc):
        removed_mask = bytearray(len(data))
        for start in (i for i, key in enumerate(doc_hashes) if hash_counts[key] > 1):
            removed_mask[start : start + window] = b"\1" * window
        remainder = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", removed_mask)
        )
        yield [run.span() for run in re.finditer(b"\1+", removed_mask)], remainder


def assert_matches_brute_force(spark, texts, window, **options):
    rows = corpus.collect_by_id(
        remove_repeated_substrings(corpus.documents(spark, texts), window, **options)
    )
    assert [
        (rows[doc_id].spans, rows[doc_id].remainder) for doc_id in range(len(texts))
    ] == list(remove_repeats_brute_force(texts, window))


def test_query_matches_brute_force(spark, corpus_folder, texts):
    expected = {}
    for (doc_id, text), (spans, remainder) in zip(
        texts.items(), remove_repeats_brute_force(texts.values(), 200)
    ):
        size = len((text or "").encode())
        expected[doc_id] = (
            doc_id,
            size,
            size - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
    assert (
        corpus.collect_by_id(queries.repeated_passages(spark, corpus_folder))
        == expected
    )


def test_handles_window_size_edge_cases_overlaps_and_document_boundaries(spark):
    full_window = corpus.prose(1, 99)[:200]
    below_window = corpus.prose(2, 99)[:199]
    split_text = corpus.prose(3, 99)[:300]
    texts = [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{below_window}>",
        f"[{below_window}]",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "é" * 300 + "è",
        "\0" * 5000,
        "xy" * 600_000,
        corpus.prose(4, 20_000) * 2,
    ]
    assert_matches_brute_force(spark, texts + corpus.EDGE_CASE_TEXTS, 200)


@pytest.mark.parametrize(
    ("window", "options"),
    [(200, {"bucket_bytes": 3000}), (40, {"bucket_bytes": 9000, "fan_out": 4})],
)
def test_matches_repeats_across_bucket_boundaries(spark, window, options):
    rng = random.Random(window)
    common = corpus.prose(0, 99)[: window * 3 // 4]
    affixes = [corpus.prose(seed, 25) for seed in range(1, 150)]
    texts = [
        rng.choice(affixes)[rng.randrange(99) :]
        + common
        + rng.choice(affixes)[: rng.randrange(99)]
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts + texts[:1] * 100, window, **options)


def test_finds_random_repeats_in_small_alphabet(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a\0", [8, 1], k=rng.randrange(400))) for _ in range(80)
    ]
    assert_matches_brute_force(spark, texts, 48)


def test_rows_with_duplicate_or_null_ids_keep_their_own_spans(spark):
    repeated_text = corpus.prose(1, 99)
    unique_text = corpus.prose(2, 99)
    rows = remove_repeated_substrings(
        corpus.documents(
            spark,
            [repeated_text, repeated_text, unique_text, repeated_text],
            doc_id=[1, 1, 1, None],
        )
    ).collect()
    assert Counter((row.doc_id, row.remainder) for row in rows) == {
        (1, b""): 2,
        (1, unique_text.encode()): 1,
        (None, b""): 1,
    }


def test_multikey_quicksort_matches_builtin_sort():
    strings = np.random.default_rng(0).choice(
        np.array([0, 255], np.uint8), (3000, 24), p=[0.9, 0.1]
    )
    assert list(map(bytes, strings[multikey_quicksort(strings)])) == sorted(
        map(bytes, strings)
    )
