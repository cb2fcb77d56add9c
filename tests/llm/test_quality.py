import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import kneser_ney, queries
from riskloom.llm.kneser_ney import (
    NUM_SHAPES,
    discounts,
    map_scored,
    compute_word_shapes,
)
from riskloom.llm.parcels import Inbox, encode
from riskloom.llm.quality_classifier import Gaussian, QualityModel, with_statistics
from riskloom.llm.quality_rules import QualityRules, apply_rules, drop_rejected
from riskloom.llm.texts import TokenizedTexts
from riskloom.runtime import create_small_dataframe
from tests.llm import corpus


def counts(text):
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_rules_match_reference_counts_and_filter_low_quality_documents(
    spark, corpus_folder, texts
):
    rows = corpus.collect_by_id(queries.quality_verdicts(spark, corpus_folder))
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: counts(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    kept_by_label = defaultdict(list)
    for label in corpus.read(corpus_folder, "labels"):
        if not rows[label["doc_id"]].base_failed:
            kept_by_label[label["quality"]].append(rows[label["doc_id"]].kept)
    assert np.mean(kept_by_label[1]) > 0.98
    assert np.mean(kept_by_label[0]) < 0.2


def test_min_and_max_perplexity_thresholds_apply_per_language(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: price lists and random characters.
    prices = [
        " ".join(f"{rng.randrange(10**5, 10**6)} |" for _ in range(150))
        for _ in range(31)
    ]
    garbled = " ".join(
        "".join(rng.choices("aZ9.,#", k=rng.randrange(1, 18))) for _ in range(300)
    )
    texts = (
        [corpus.prose(seed, 300) for seed in range(100)]
        + [garbled]
        + prices
        + [corpus.prose(100, 200_000)]
    )
    documents = corpus.documents(
        spark, texts, lang=[None] * 102 + ["prices"] * 30 + [None]
    )
    rows = corpus.collect_by_id(apply_rules(documents))
    assert [doc_id for doc_id in sorted(rows) if not rows[doc_id].kept] == [100, 101]
    assert (
        rows[100].perplexity > rows[100].max_perplexity
        and rows[101].perplexity < rows[101].min_perplexity
    )

    with_duplicates_df = documents.union(documents.where("doc_id IN (0, 101)")).fillna(
        "prose", "lang"
    )
    filtered_df = drop_rejected(
        with_duplicates_df, QualityRules(bands={"prose": (4, 1000)})
    )
    assert filtered_df.columns == documents.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [0, *range(101), *range(102, 133)]
    )


def test_languages_with_few_documents_get_perplexity_thresholds(spark):
    # Synthetic low-quality text: a price list and keywords with trailing symbols.
    prices = " ".join(f"{number} |" for number in range(100_000, 100_150))
    spam = " ".join(f"{word}###" for word in corpus.prose(60, 300).split())
    texts = [*(corpus.prose(seed, 300) for seed in range(56)), spam, prices, "short"]
    languages = ["en"] * 40 + ["fr"] + ["es"] * 16 + ["de", "it"]
    rows = corpus.collect_by_id(
        apply_rules(corpus.documents(spark, texts, lang=languages))
    )
    assert [doc_id for doc_id in sorted(rows) if not rows[doc_id].kept] == [56, 57, 58]
    assert all(row.min_perplexity < row.max_perplexity for row in rows.values())


def test_discounts_match_formula_or_fall_back_to_defaults():
    assert discounts(100, 50, 30, 20) == pytest.approx([0.5, 1.1, 3 - 4 / 3])
    assert discounts(3, 0, 0, 0) == [0.5, 1.0, 1.5]


def collect_log_scores(spark, texts, training=None, **options):
    def to_score_table(scored):
        return pa.table(
            [scored.rows["doc_id"], *scored[-2:]], ["doc_id", "words", "shapes"]
        )

    documents = corpus.documents(spark, texts)
    training = training and corpus.documents(spark, training)
    scores_df = map_scored(
        documents,
        to_score_table,
        "doc_id long, words double, shapes double",
        training,
        **options,
    )
    return np.array(sorted(scores_df.collect()))[:, 1:]


def extract_trigrams(text):
    """Return a (word trigram, shape trigram) pair for each token."""
    sequences = [
        [0, 0, *tokens, 0]
        for tokens in (
            corpus.words(text),
            compute_word_shapes(TokenizedTexts(pa.array([text]))).tolist(),
        )
    ]
    return list(zip(*(zip(padded, padded[1:], padded[2:]) for padded in sequences)))


def build_count_tables(trigram_counts):
    tables = {3: trigram_counts, 2: Counter(), 1: Counter()}
    for order in (3, 2):
        for ngram, count in tables[order].items():
            tables[order - 1][ngram[1:]] += count if order == 3 and ngram[1] == 0 else 1
    return tables


def textbook(grams, held_out):
    full_tables = build_count_tables(Counter(grams))
    tables = build_count_tables(Counter(grams) - Counter([held_out]))

    @cache
    def get_context_stats(context):
        table = tables[len(context) + 1]
        discount_by_count = [
            0,
            *discounts(
                *(
                    list(full_tables[len(context) + 1].values()).count(freq)
                    for freq in range(1, 5)
                )
            ),
        ]
        ngram_counts = [
            count for ngram, count in table.items() if ngram[:-1] == context
        ]
        return (
            discount_by_count,
            sum(ngram_counts),
            sum(discount_by_count[min(count, 3)] for count in ngram_counts),
        )

    def probability(ngram, base_prob):
        if not ngram:
            return base_prob
        (discount_by_count, total, backoff_mass), count, backoff_prob = (
            get_context_stats(ngram[:-1]),
            tables[len(ngram)][ngram],
            probability(ngram[1:], base_prob),
        )
        return (
            (count - discount_by_count[min(count, 3)] + backoff_mass * backoff_prob)
            / total
            if total
            else backoff_prob
        )

    return probability


def build_reference_scorer(train_tokens, held_out=(None, None)):
    """Build a function that returns a token's probability and the relative frequency of its shape."""
    shape_counts = Counter(
        [*range(NUM_SHAPES), *(shapes[-1] for _, shapes in train_tokens)]
    )
    word_model, shape_model = map(textbook, zip(*train_tokens), held_out)
    vocabulary = {
        words[-1] for words, _ in Counter(train_tokens) - Counter([held_out])
    } - {0}

    def score_token(words, shapes):
        shape_prob = shape_model(shapes, 1 / NUM_SHAPES)
        shape_freq = shape_counts[shapes[-1]] / shape_counts.total()
        return (
            word_model(words, 0 if words[-1] in vocabulary else shape_prob),
            shape_freq,
        )

    return score_token


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 1500, "fan_out": 5}])
def test_kneser_ney_matches_reference_model(spark, options):
    texts = [corpus.prose(seed, 80) for seed in range(30)] + ["", "lo"]
    train_tokens = [token for text in texts for token in extract_trigrams(text)]
    score_token, eval_texts = build_reference_scorer(train_tokens), [
        corpus.prose(99, 40),
        "",
        "### lo",
        texts[0],
    ]
    expected = [
        -np.log([score_token(*token) for token in extract_trigrams(text)]).mean(axis=0)
        for text in eval_texts
    ]
    assert collect_log_scores(
        spark, eval_texts, texts + texts[:3], **options
    ) == pytest.approx(np.array(expected))

    vocabulary = {(words[-1], shapes[-1]) for words, shapes in train_tokens} | {
        (None, shape) for shape in range(1, NUM_SHAPES)
    }
    for words, shapes in extract_trigrams(texts[0])[:20]:
        total = sum(
            score_token((*words[:2], word), (*shapes[:2], shape))[0]
            for word, shape in vocabulary
        )
        assert total == pytest.approx(1)


def test_training_tokens_get_leave_one_out_scores(spark):
    texts = [corpus.prose(seed, 30) for seed in range(6)] + [
        "",
        "",
        "lo",
        "lo mi",
        "lo mi ne lo mi ne",
    ]
    train_tokens = [token for text in texts for token in extract_trigrams(text)]

    def score_leave_one_out(token):
        return build_reference_scorer(train_tokens, token)(*token)

    expected = [
        -np.log(list(map(score_leave_one_out, extract_trigrams(text)))).mean(axis=0)
        for text in texts
    ]
    assert collect_log_scores(spark, texts) == pytest.approx(np.array(expected))


def test_large_block_is_scored_in_chunks_with_bounded_memory(monkeypatch):
    texts = pa.table(
        {
            "text": [corpus.prose(0, 1000)] * 300,
            "_counted": [True] * 300,
            "_scored": [True] * 300,
        }
    )

    def make_inbox(*count_tables):
        tables = [(kneser_ney._ROWS, texts), *enumerate(count_tables, kneser_ney._SUMS)]
        return Inbox(
            0, iter([(0, kind, pa.py_buffer(encode(table))) for kind, table in tables])
        )

    # Synthetic aggregate counts, with one row per distinct n-gram.
    sizes = [
        len(kneser_ney._Block(make_inbox()).grams(order)[0]) for order in (3, 2, 1)
    ]
    columns = "count", "shard", "surplus", "twice", "thrice", "rest"
    count_tables = [
        pa.table([np.arange(size) % 5 + 1, *np.ones((5, size), int)], columns)
        for size in sizes
    ]
    discount_by_count = np.array([0, 0.5, 1, 1.5])
    shape_levels = [
        kneser_ney._Level(
            np.ones(NUM_SHAPES, int),
            np.array([NUM_SHAPES]),
            np.array([NUM_SHAPES / 2]),
            discount_by_count,
        )
    ]

    def compute_scores():
        return kneser_ney._score_block(
            lambda scored: pa.table({"log": scored[3]}),
            shape_levels,
            [discount_by_count] * 3,
            9e3,
            9,
            make_inbox(*count_tables),
        )

    tracemalloc.start()
    chunked_scores = compute_scores()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 110 * 300_000
    monkeypatch.setattr(kneser_ney, "_TOKENS_AT_ONCE", 1 << 30)
    assert compute_scores() == chunked_scores


def test_distinguishes_rare_words_with_same_shape(spark):
    # A synthetic phrase that occurs once among 50,000 words of another language.
    training = corpus.documents(spark, [corpus.prose(0, 50_000), "wug dax fep zib"])
    rows = corpus.collect_by_id(
        apply_rules(
            corpus.documents(spark, ["wug dax fep zib", "zib fep dax wug"]),
            training=training,
        )
    )
    assert 100 * rows[0].perplexity < rows[1].perplexity


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, corpus_folder, texts, tmp_path
):
    rows = corpus.collect_by_id(queries.quality_scores(spark, corpus_folder))
    labels = corpus.read(corpus_folder, "labels")
    assert {doc_id: row.held_out for doc_id, row in rows.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    }
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows.values()
    )
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    assert (
        np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in held_out]
        )
        > 0.95
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    documents_without_metadata = corpus.table(list(texts.values()), doc_id=texts)
    folder = corpus.write(
        tmp_path,
        documents=documents_without_metadata,
        labels=pa.Table.from_pylist(labels),
    )
    rescored_df = queries.quality_scores(spark, folder)
    assert {row.doc_id: row.score for row in rescored_df.collect()} == pytest.approx(
        {doc_id: rows[doc_id].score for doc_id in rows}
    )


def test_cholesky_log_density_matches_direct_formula():
    points = np.random.default_rng(0).normal(size=(9, 3))
    covariance = np.cov(points.T)
    mean = points.mean(axis=0)
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -1 - np.log(np.linalg.det(covariance)) / 2 - distances / 2
    assert Gaussian(mean, np.linalg.cholesky(covariance), -1).log_density(
        points
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, None), (None, 1), (2, 7)], [(1, 1), (1, 1)], [(1, 1), (1, 0), (2, 0)]],
)
def test_classifier_scores_all_rows_with_sparse_invalid_or_missing_labels(
    spark, labels
):
    texts = [*corpus.EDGE_CASE_TEXTS, "word " * 300_000]
    stats_df = with_statistics(
        corpus.documents(spark, texts, doc_id=[None, 1, 1, *range(2, len(texts) - 1)])
    )
    model = QualityModel.fit(
        stats_df, create_small_dataframe(spark, labels, "doc_id long, quality int")
    )
    scores = [score for [score] in stats_df.select(model.score("statistics")).collect()]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert (1, 1) in labels or set(scores) == {0.5}
