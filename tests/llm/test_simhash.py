import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
    find_pairs_within_budget,
)
from riskloom.runtime import create_small_dataframe
from tests.llm import corpus


def reference_simhash(text):
    words = corpus.words(corpus.ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_query_matches_all_pairs_comparison(spark, corpus_folder, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    }
    assert (
        corpus.collect_by_id(queries.near_duplicate_groups(spark, corpus_folder))
        == expected
    )
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 1024), (3, 8), (6, 16)])
def test_hamming_edges_preserve_connectivity_in_dense_clusters(
    spark, distance, tile_size
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(9)))
        for centre in centres * 150
    }
    signed = {value: value - (value >> 63 << 64) for value in values}
    edges = [
        (signed[a], signed[b])
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= distance
    ]
    fingerprints_df = create_small_dataframe(
        spark, zip(signed.values()), "fingerprint long"
    )
    component_ids = dict(
        connected_components(
            build_hamming_edges(fingerprints_df, distance, tile_size)
        ).collect()
    )
    assert {
        node: component_ids.get(node, node) for node in signed.values()
    } == reference_connected_components(signed.values(), edges)


def test_budget_filter_keeps_all_near_pairs_and_prunes_most_far_pairs():
    def find_candidates(xor_masks):
        return {
            i
            for start in range(4)
            for i in find_pairs_within_budget(
                xor_masks, np.full(len(xor_masks), start), 3
            )
        }

    near_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)],
        np.uint64,
    )
    assert len(find_candidates(near_masks)) == len(near_masks)
    low_half_masks = np.random.default_rng(0).integers(
        1 << 32, size=10_000, dtype=np.uint64
    )
    assert len(find_candidates(low_half_masks)) < 100


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(1000, 1400), 400)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300))]
    components_df = connected_components(
        create_small_dataframe(
            spark, ((max(edge), min(edge)) for edge in edges), EDGE_SCHEMA
        )
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1001, 1400), 1000
    ) | dict.fromkeys([*range(1, 300), 999], 0)


def test_deduplicates_long_repeated_blank_and_null_id_documents(spark):
    long_text = corpus.prose(1, 200_000)
    short_text = corpus.prose(2, 50)
    texts = [
        long_text,
        long_text + " more",
        short_text,
        short_text,
        short_text.upper(),
        None,
        " ",
        corpus.prose(3, 50),
    ]
    documents = corpus.documents(spark, texts, doc_id=[2, 1, 5, 5, None, 8, 9, None])
    groups = find_near_duplicates(documents).collect()
    assert sorted(row.component_id or 0 for row in groups) == [0, 1, 1, 5, 5, 5, 8, 8]
    assert {row.fingerprint % (1 << 64) for row in groups if row.doc_id == 2} == {
        reference_simhash(long_text)
    }
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert {
        doc_id: row.text
        for doc_id, row in corpus.collect_by_id(deduplicated_df).items()
    } == {1: texts[1], 5: short_text, 8: None, None: texts[7]}
