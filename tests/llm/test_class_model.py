"""Test the class model against reference counts, and the clustering for local optimality."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shiftbook.llm import queries
from shiftbook.llm.class_model import (
    train_class_model,
    estimate_transition_probabilities,
)
from shiftbook.llm.exchange import count_class_bigrams, fit_exchange_clustering
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lowered_words,
    text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, get_sample_data_dir

PARTS_OF_SPEECH = (
    ("the", "a", "this"),
    ("cat", "dog", "bird", "fish"),
    ("sees", "likes", "bites"),
)


def sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(part) for part in PARTS_OF_SPEECH * rng.randint(1, 9))


def tokenize_with_end_marker(content: str | None) -> list[str | None]:
    return [*lowered_words(content), None]


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    tokens = rng.choice(25, 3000, p=rng.dirichlet(np.ones(25)))
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(assignments):
        counts = count_class_bigrams(bigram_counts, assignments, 5)
        joint, marginal = (
            n[n > 0] @ np.log(n[n > 0]) for n in (counts, counts.sum(axis=0))
        )
        return joint - 2 * marginal

    fitted = fit_exchange_clustering(bigram_counts, classes=5, sweeps=50)
    moves = [
        np.where(np.arange(25) == i, target, fitted)
        for i in range(1, 25)
        for target in range(1, 5)
    ]
    assert max(map(log_likelihood, moves)) <= log_likelihood(fitted) + 1e-5


def test_model_learns_parts_of_speech_and_word_order(spark):
    model = train_class_model(
        documents(spark, list(map(sentences, range(200)))), classes=4
    )
    class_by_word = dict(
        collect_sorted_rows(model.word_classes().select("word", "word_class"))
    )
    classes = [
        sorted({class_by_word[word] for word in part}) for part in PARTS_OF_SPEECH
    ]
    assert sorted(classes) == [[1], [2], [3]]
    scored = model.score(
        documents(spark, ["the cat sees a dog likes", "cat the a likes sees dog"])
    )
    (_, fluent_perplexity), (_, shuffled_perplexity) = collect_sorted_rows(
        scored.select("doc_id", "perplexity")
    )
    assert fluent_perplexity < 5 and shuffled_perplexity > 100


@pytest.mark.parametrize("carried_words", [0, 50])
def test_scores_match_reference_implementation(spark, carried_words):
    texts = [
        *EDGE_CASE_TEXTS,
        text(0, 300_000),
        *(text(seed, 30) for seed in range(1, 60)),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    params = {
        "classes": 6,
        "single_words": 20,
        "bundles": 30,
        "carried_words": carried_words,
    }
    model = train_class_model(docs, **params)

    counts = Counter(
        token for content in texts for token in tokenize_with_end_marker(content)
    )
    class_by_word = {
        None: 0,
        **dict(collect_sorted_rows(model.word_classes().select("word", "word_class"))),
    }
    class_totals = np.ones(6)
    for token, count in counts.items():
        class_totals[class_by_word[token]] += count + (token is not None)

    def get_trigram_indices(content):
        padded = [
            0,
            0,
            *(class_by_word[token] for token in tokenize_with_end_marker(content)),
        ]
        return padded[:-2], padded[1:-1], padded[2:]

    trigram_counts = np.zeros((6, 6, 6))
    for content in texts:
        np.add.at(trigram_counts, get_trigram_indices(content), 1)
    transitions = estimate_transition_probabilities(trigram_counts)
    assert np.allclose(transitions.sum(axis=-1), 1) and transitions.min() > 0

    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    for row in model.score(docs).collect():
        tokens, indices = tokenize_with_end_marker(
            texts[row.doc_id]
        ), get_trigram_indices(texts[row.doc_id])
        log_count_sum = sum(math.log10(counts[token] + 1) for token in tokens)
        assert row.n_tokens == row.n_known == len(tokens)
        base_score = log_count_sum - len(tokens) * math.log10(
            counts.total() + len(counts) + 1
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        score = (
            log_count_sum
            + np.log10(transitions[indices] / class_totals[indices[2]]).sum()
        )
        assert row.score == pytest.approx(score, rel=1e-9)


def test_empty_model_scores_unknown_words_duplicates_and_null_ids(spark):
    model = train_class_model(
        documents(spark, []), classes=4, single_words=5, bundles=5
    )
    rows = [(1, "two words", None), (1, "two words", None), (None, None, None)]
    actual = collect_sorted_rows(model.score(frame(spark, rows, DOCUMENTS_SCHEMA)))
    assert [row[:4] for row in actual] == [
        (1, 3, 0, 0.0),
        (1, 3, 0, 0.0),
        (None, 1, 0, 0.0),
    ]
    assert [row[5] for row in actual] == pytest.approx([4, 4, 4])
    assert model.score(documents(spark, [])).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = queries.class_ngram_scores(spark, get_sample_data_dir("sf0.001")).collect()
    held_out = [row for row in rows if row.held_out]
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.n_known for row in held_out) < sum(row.n_tokens for row in held_out)
    assert (
        sum(row.base_score for row in held_out) < sum(row.score for row in held_out) < 0
    )
