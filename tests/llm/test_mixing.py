import math
import random
from collections import Counter, defaultdict

import pytest

from riskloom.llm import queries
from riskloom.llm.mixing import assign_cyclic_weights, mix_corpus, build_mixing_plan
from riskloom.runtime import create_small_dataframe
from tests.llm import corpus


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def compute_totals(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row.source] += value_fn(row)
    return totals


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", "", None],
        [200, 60, 60, 2, 30, 25, 1, 40],
        k=900,
    )
    return corpus.documents(
        spark, ["w " * int(rng.lognormvariate(3, 1.5)) for _ in sources], source=sources
    )


def test_query_meets_per_source_targets(spark, corpus_folder, texts):
    rows = corpus.collect_by_id(queries.source_mix(spark, corpus_folder))
    assert {doc_id: row.size for doc_id, row in rows.items()} == {
        doc_id: len(corpus.words(text)) for doc_id, text in texts.items()
    }
    sizes = compute_totals(rows.values(), lambda row: row.size)
    sampled_sizes = compute_totals(rows.values(), lambda row: row.taken)
    expected = compute_expected_targets(sizes)
    for row in rows.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(expected[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    assert sampled_sizes == pytest.approx(expected, rel=0.01)


def test_sampling_rates_use_one_exponential_tilt_per_source_and_meet_targets(uneven):
    rows = build_mixing_plan(
        uneven, assign_cyclic_weights(uneven, (1, 2, 3)), lane_documents=100
    ).collect()
    expected = compute_expected_targets(compute_totals(rows, lambda row: row.size))
    assert compute_totals(rows, lambda row: row.rate * row.size) == pytest.approx(
        expected, rel=1e-5
    )
    assert compute_totals(rows, lambda row: row.copies * row.size) == pytest.approx(
        expected, rel=0.01
    )
    assert any(row.target == 3 * row.source_size for row in rows)
    tilts_by_source = defaultdict(list)
    for row in rows:
        if row.size and 0.01 < row.rate < 2.99:
            tilts_by_source[row.source].append(
                math.log(2 * row.rate / (3 - row.rate)) / row.size
            )
    assert all(
        min(tilts) == pytest.approx(max(tilts)) for tilts in tilts_by_source.values()
    )


def test_mix_matches_plan_regardless_of_partitioning(uneven):
    weights = assign_cyclic_weights(uneven, (1, 2, 3))
    planned_copies = Counter(
        {row.doc_id: row.copies for row in build_mixing_plan(uneven, weights).collect()}
    )
    mixed_df = mix_corpus(uneven.repartition(11), weights)
    assert mixed_df.columns == uneven.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_handles_duplicate_rows_null_ids_and_empty_or_unweighted_sources(spark):
    texts = ["a b"] * 4 + ["c d", None, "w " * 300_000]
    sources = ["x"] * 4 + [None, "blank", "unweighted"]
    documents = corpus.documents(
        spark, texts, doc_id=[1, 1, 1, 1, None, 2, 3], source=sources
    )
    weights = create_small_dataframe(
        spark, [("x", 1.0), (None, 1.0), ("blank", 1.0)], "source string, weight double"
    )
    assert Counter(row.doc_id for row in mix_corpus(documents, weights).collect()) == {
        1: 12,
        None: 3,
        2: 1,
    }


def test_heavily_duplicated_rows_differing_only_in_passthrough_column_stay_distinct(
    spark,
):
    langs = ["en"] * 70_000 + ["de", "de", None]
    documents = corpus.documents(
        spark, ["a b"] * len(langs), doc_id=[None] * len(langs), lang=langs
    )
    weights = create_small_dataframe(
        spark, [("web", 1.0)], "source string, weight double"
    )
    assert dict(
        mix_corpus(documents, weights).groupBy("lang").count().collect()
    ) == Counter(langs)
