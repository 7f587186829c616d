"""Test the factorisation machine against its definition and the classifier on held-out data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from milepost.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingSettings,
)
from milepost.llm.quality import QualityClassifier
from milepost.sources.tables import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_low_quality_text,
    labels,
    prose,
)
from tests.support import collect_rows

ROWS = SparseRows(
    np.array([3, 1, 4]), np.array([0, 2, 5, 1, 5, 4, 3, 0]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (6, 4))


def mixed_texts(seeds):
    return [prose(seed) if seed % 4 else make_low_quality_text(seed) for seed in seeds]


@pytest.fixture(scope="module")
def training_set(spark):
    quality_labels = [int(seed % 4 > 0) for seed in range(300)]
    return documents(spark, mixed_texts(range(300))), labels(spark, quality_labels)


@pytest.fixture(scope="module")
def classifier(training_set):
    return QualityClassifier.fit(
        *training_set, training=TrainingSettings(shard_rows=100)
    )


def test_linear_time_score_matches_naive_pairwise_sum():
    expected = []
    for indices in np.split(np.arange(8), [3, 4]):
        terms = [PARAMETERS[ROWS.features[i]] * ROWS.values[i] for i in indices]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        expected.append(
            1 / (1 + np.exp(-sum(term[0] for term in terms) - pairwise_sum))
        )
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    targets = np.array([1, 0, 1])

    def log_loss(parameters):
        probabilities = FactorisationMachine(parameters).probabilities(ROWS)
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    deltas = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_grad = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-6
        for delta in deltas
    ]
    analytic_grad = FactorisationMachine(PARAMETERS).gradient(ROWS, targets)
    assert analytic_grad.ravel() == pytest.approx(numerical_grad, abs=1e-6)


def test_filters_unseen_documents_by_quality(spark, classifier):
    seeds = range(1_000, 1_200)
    filtered_df = classifier.keep_good(documents(spark, mixed_texts(seeds), seeds))
    assert sorted(collect_rows(filtered_df, "doc_id")) == [
        (seed,) for seed in seeds if seed % 4
    ]


def test_scores_are_independent_of_batching_and_partitioning(
    spark, classifier, training_set
):
    docs, labels_df = training_set
    retrained = QualityClassifier.fit(
        docs.repartition(7), labels_df, training=TrainingSettings(shard_rows=100)
    )
    texts = [*EDGE_CASE_TEXTS, *mixed_texts(range(8))]
    scores = collect_rows(
        classifier.score(documents(spark, texts).coalesce(1)), "score"
    )
    reversed_scores = collect_rows(
        retrained.score(documents(spark, texts[::-1])), "score"
    )
    assert scores == reversed_scores[::-1] and all(
        0 <= score <= 1 for (score,) in scores
    )


def test_learns_interactions_between_words_and_metadata(spark):
    rng = random.Random(1)
    cases = [
        (rng.choice(["tea", "rum"]), rng.choice(["cafe", None])) for _ in range(200)
    ]
    quality_labels = [int((text == "tea") == (site == "cafe")) for text, site in cases]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    docs = create_small_table(spark, rows, "doc_id long, text string, site string")
    scored_df = QualityClassifier.fit(
        docs, labels(spark, quality_labels), metadata=["site"]
    ).score(docs)
    assert collect_rows(scored_df.select(F.round("score"))) == list(zip(quality_labels))


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scored_df = QualityClassifier.fit(docs, labels(spark, [None])).score(docs)
    assert set(collect_rows(scored_df, "score")) == {(0.5,)}


def test_save_and_load_preserves_scores_and_validates_metadata(
    spark, classifier, tmp_path
):
    path = f"{tmp_path}/quality"
    docs = documents(spark, mixed_texts(range(8)))
    classifier.save(spark, path)
    loaded = QualityClassifier.load(spark, path)
    assert collect_rows(loaded.score(docs)) == collect_rows(classifier.score(docs))
    with pytest.raises(ValueError, match="0 metadata columns"):
        QualityClassifier.load(spark, path, metadata=["site"])
