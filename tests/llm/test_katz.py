import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from riskloom.llm import queries
from riskloom.llm.katz import KatzModel, compute_good_turing_discounts
from tests.llm import corpus


def tokens(text):
    return [*corpus.words(corpus.ascii_lower(text)), ""]


class ReferenceKatzModel:
    """In-memory reference implementation of the standard Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.pairs(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        count_of_counts = Counter(
            (len(context), count)
            for context, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.discounts = [
            compute_good_turing_discounts(
                [count_of_counts[length, r] for r in range(1, 7)]
            )
            for length in range(order)
        ]
        self.distribution = cache(self.distribution)

    def pairs(self, text):
        padded = [""] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def distribution(self, context):
        counts = self.after[context]
        discounts = self.discounts[len(context)]
        discounted_counts = {
            word: count * discounts[min(count, len(discounts) - 1)]
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        observed_probs = {
            word: count / total for word, count in discounted_counts.items()
        }
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in observed_probs)
            if context
            else 0
        )
        return observed_probs, (1 - sum(observed_probs.values())) / (
            1 - lower_order_mass
        )

    def probability(self, context, word):
        observed_probs, backoff_weight = self.distribution(context)
        return observed_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*pair)) for pair in self.pairs(text))


def test_discounted_mass_equals_singleton_count():
    count_of_counts = [1000, 300, 150, 90, 60, 42]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert sum(
        (1 - discounts[r]) * r * count_of_counts[r - 1] for r in range(1, 6)
    ) == pytest.approx(count_of_counts[0])


@pytest.mark.parametrize(
    "seen",
    [
        [0] * 6,
        [5, 0, 0, 0, 0, 0],
        [10, 500, 3, 400, 1, 300],
        [1000, 300, 150, 90, 60, 99],
    ],
)
def test_discounts_stay_in_range_for_irregular_counts(seen):
    assert all(0 < discount <= 1 for discount in compute_good_turing_discounts(seen))


def test_query_matches_reference_model(spark, corpus_folder, texts):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not is_held_out[doc_id]], 2
    )
    unigram_counts = reference.after[()]
    total = reference.after[()].total()
    rows = corpus.collect_by_id(queries.language_model_scores(spark, corpus_folder))
    assert set(rows) == set(texts)
    for doc_id, text in texts.items():
        token_counts = [unigram_counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert rows[doc_id][:5] == (
            doc_id,
            is_held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert rows[doc_id][5:] == pytest.approx(
            (base_score, reference.score(text)), rel=1e-9
        )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_trigram_model_is_normalised_with_hot_keys_and_small_fan_out(spark):
    train_texts = (
        [corpus.prose(seed, 60) + " of the" * 15 for seed in range(40)]
        + corpus.EDGE_CASE_TEXTS
        + ["same same"] * 9
    )
    texts = [
        *train_texts,
        "of the of unseen the",
        *(corpus.prose(seed, 60) for seed in range(40, 60)),
        "of " * 300_000,
    ]
    reference = ReferenceKatzModel(train_texts, 3)
    model = KatzModel.fit(corpus.documents(spark, train_texts), order=3, fan_out=5)
    scores = {
        doc_id: row.score
        for doc_id, row in corpus.collect_by_id(
            model.score(corpus.documents(spark, texts))
        ).items()
    }
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, texts))), rel=1e-9
    )
    assert dict(model.counts(2).collect())["of the "] == 600
    for context in [
        ("of", "the"),
        ("", ""),
        ("same", "same"),
        ("unseen", "lo"),
        ("lo", "unseen"),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], "unseen"]
        ) == pytest.approx(1)


def test_garbled_text_has_higher_perplexity_than_held_out_text(spark):
    model = KatzModel.fit(
        corpus.documents(spark, [corpus.prose(seed, 200) for seed in range(50)])
    )
    texts = [
        corpus.prose(50, 300),
        corpus.prose(51, 300, "zq xj qq vz wx jq kx zz qv xx"),
    ]
    clean, garbled = (
        model.perplexity(corpus.documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert garbled.n_known == 1 and garbled.perplexity > 10 * clean.perplexity


def test_handles_empty_training_set_duplicate_ids_and_null_ids(spark):
    model = KatzModel.fit(corpus.documents(spark, []))
    rows = corpus.collect_by_id(
        model.score(corpus.documents(spark, ["a b", "a b", None], doc_id=[1, 1, None]))
    )
    assert rows == {1: (1, 6, 0, 0.0, 0.0), None: (None, 1, 0, 0.0, 0.0)}
