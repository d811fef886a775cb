"""Tests for ordinal regression on data from a known distribution. The insults are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shiftbook.llm import queries
from shiftbook.llm.ordinal import SparseRows, fit_cumulative_link
from shiftbook.llm.toxicity import sample_labelled_examples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, severity int"
INSULTS_BY_SEVERITY = {
    0: [""],
    1: ["Zub,", "wug"],
    2: ["GRAXX!", "(snurf)"],
    5: ["blorptastic", "blorptoid."],
}


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 5)) < 0.3
    weights = np.array([2.0, 1.0, 0.0, -1.5, 3.0])
    thresholds = np.array([0.5, 1.5, 4.0])
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        SparseRows(*features.nonzero(), features.shape), ranks, 0.5, 0.02, 200
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.1
    )


def test_fit_matches_dense_proximal_gradient_descent():
    rng, l1, l2 = np.random.default_rng(1), 0.5, 0.02
    features = rng.random((200, 4)) < 0.4
    ranks = np.searchsorted(
        [0.5, 2], features @ [2, 1, 0, -1] + rng.logistic(size=len(features))
    )

    def loss(params):
        thresholds = np.concatenate(([-np.inf], params[4:], [np.inf]))
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(features @ params[:4] - thresholds[ranks + offset]))
            for offset in (0, 1)
        )
        return -np.log(upper_cdf - lower_cdf).sum() + l2 / 2 * params[:4] @ params[:4]

    params, learning_rate = np.array([0, 0, 0, 0, 0, 1.0]), 0.005
    for _ in range(1500):
        gradient = [
            (loss(params + step) - loss(params - step)) / 2e-6
            for step in np.eye(6) * 1e-6
        ]
        params -= learning_rate * np.array(gradient)
        params[:4] = np.sign(params[:4]) * np.maximum(
            np.abs(params[:4]) - learning_rate * l1, 0
        )
    fitted_params = fit_cumulative_link(
        SparseRows(*features.nonzero(), features.shape), ranks, l1, l2, 200
    )
    assert np.concatenate(fitted_params) == pytest.approx(params, abs=0.01)


def test_severity_from_binary_labels_increases_with_insult_count(spark):
    rng = random.Random(2)
    insults = ["zub", "wug", "graxx", "snurf", "blorp", "fnord"]
    insult_counts = rng.choices([0, 1, 3, 5], [9, 1, 1, 1], k=600)
    texts = [
        " ".join([text(i, 20), *rng.sample(insults, n)])
        for i, n in enumerate(insult_counts)
    ]
    labels_df = frame(
        spark, [(i, min(n, 1)) for i, n in enumerate(insult_counts)], LABELS_SCHEMA
    )
    graded_examples = sample_labelled_examples(
        documents(spark, texts), labels_df, "severity"
    ).graded_by_abuse()
    assert graded_examples.graded_by_abuse() is graded_examples
    test_df = documents(spark, [" ".join(insults[:n]) for n in (0, 1, 3, 5)])
    severities = [
        row[1] for row in collect_sorted_rows(graded_examples.fit().score(test_df))
    ]
    assert severities == pytest.approx([0, 1, 2, 3], abs=0.4)


def test_number_of_informative_terms_is_not_capped(spark):
    toxic_text = " ".join(f"z{number}" for number in range(3000))
    docs_df = documents(
        spark, [toxic_text, toxic_text, *(text(seed, 5) for seed in range(60))]
    )
    labels_df = frame(spark, [(i, int(i < 2)) for i in range(62)], LABELS_SCHEMA)
    assert len(sample_labelled_examples(docs_df, labels_df, "severity").terms) == 3000


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_fits_multiple_thresholds_with_few_labels(spark, scale):
    assert (
        len(
            queries.toxicity_severity(spark, get_sample_data_dir(scale))
            .first()
            .grade_probabilities
        )
        > 2
    )


def test_predicts_grades_for_unseen_texts(spark):
    rng = random.Random(0)
    grades = rng.choices([0, 1, 2, 5], [7, 1, 1, 1], k=1500)
    texts = [
        f"{text(i, 20)} {rng.choice(INSULTS_BY_SEVERITY[grade])}"
        for i, grade in enumerate(grades)
    ]
    labels_df = frame(
        spark,
        [*enumerate(grades[:1200]), (0, 0), (1300, None), (None, 5)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(documents(spark, texts))
    model = sample_labelled_examples(
        docs_df, with_conflicting_columns(labels_df), "severity"
    ).fit()
    predictions = model.score(docs_df.filter("doc_id >= 1200")).collect()
    assert all(row.grade == grades[row.doc_id] for row in predictions)
    assert all(abs(row.expected_severity - row.grade) < 0.3 for row in predictions)
    assert all(sum(row.grade_probabilities) == pytest.approx(1) for row in predictions)

    long_toxic_text = f"{text(0, 300_000)} Blorptish"
    rows = [
        *((1, content, None) for content in EDGE_CASE_TEXTS),
        (2, text(0, 300_000), None),
        (None, long_toxic_text, ""),
    ]
    actual = collect_sorted_rows(
        model.score(frame(spark, rows, DOCUMENTS_SCHEMA)).select("doc_id", "toxic")
    )
    assert actual == [*[(1, False)] * len(EDGE_CASE_TEXTS), (2, False), (None, True)]


@pytest.mark.parametrize("labelled, grade", [([], 0), ([(0, 2), (1, 2)], 2)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, labelled, grade):
    docs_df = documents(spark, ["some text", None])
    model = sample_labelled_examples(
        docs_df, frame(spark, labelled, LABELS_SCHEMA), "severity"
    ).fit()
    assert (
        collect_sorted_rows(model.score(docs_df).select("grade", "expected_severity"))
        == [(grade, grade)] * 2
    )
    assert model.score(docs_df.limit(0)).count() == 0


def test_model_trained_on_capped_sample_predicts_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 5 == 0
    examples = sample_labelled_examples(
        docs_df, labels_df.filter(~is_held_out), "toxic", max_labelled=3000
    )
    model = examples.graded_by_abuse().fit()
    assert len(examples.grades) <= 3000 and model.grades.tolist() == [0, 1, 2, 3]
    held_out_df = labels_df.filter(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("flagged")
    )
    outcomes = collect_sorted_rows(
        model.score(docs_df).join(held_out_df, "doc_id").select("flagged", "toxic")
    )
    true_positives = outcomes.count((True, True))
    assert true_positives > 9 * outcomes.count(
        (True, False)
    ) and true_positives > 9 * outcomes.count((False, True))
