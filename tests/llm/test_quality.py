"""The prose and the junk here are made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import word_vectors
from starmart.llm.network import Network, fit_temperature
from starmart.llm.quality import QualityModel, drop_low_quality, score_quality
from starmart.llm.word_vectors import DIMENSIONS, WordVectors
from tests.frames import make_df
from tests.llm.texts import corpus, random_text, with_clashing_columns

LABELS = "doc_id long, quality int"


def make_text(doc_id):
    clean_text = random_text(doc_id, 40 + doc_id % 50, vocabulary=300)
    low_quality_texts = [
        clean_text.replace(" ", "$$$ "),
        " ".join(clean_text.split()[:2] * 30),
    ]
    return low_quality_texts[doc_id % 2] if doc_id % 3 == 0 else clean_text


def test_quality_filter_generalises_to_unseen_documents(spark):
    docs = with_clashing_columns(corpus(spark, [(n, make_text(n)) for n in range(600)]))
    labels = make_df(spark, [(n, int(n % 3 > 0)) for n in range(400)], LABELS)
    filtered_docs = drop_low_quality(
        docs, QualityModel.train(docs, labels, max_examples=200)
    )
    assert filtered_docs.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_docs.collect()) == [
        n for n in range(600) if n % 3
    ]


def test_model_without_labels_scores_text_half_and_blank_text_zero(spark):
    docs = corpus(spark, [(1, "a text"), (2, ""), (3, None), (4, "  ")])
    scores = score_quality(
        docs, QualityModel.train(docs, make_df(spark, [(1, None)], LABELS))
    )
    assert dict(scores.collect()) == {1: 0.5, 2: 0, 3: 0, 4: 0}


def test_word_vectors_reflect_context_and_are_independent_of_partitioning(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we sell bonds",
    ] * 4
    docs = corpus(spark, enumerate(texts))
    vectors = WordVectors.learn(docs)
    cat, dog, sell = vectors.pool(pa.array(["cat", "dog", "sell"]))[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1, abs=1e-5)
    assert cat @ sell < 0.5
    assert np.array_equal(vectors.table, WordVectors.learn(docs.coalesce(1)).table)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    embeddings = np.random.default_rng(0).random(
        (word_vectors.ROWS, DIMENSIONS), np.float32
    )
    texts = pa.array([random_text(0, 1_000)])
    unchunked = WordVectors(embeddings).pool(texts)
    monkeypatch.setattr(word_vectors, "_TOKENS_AT_ONCE", 37)
    assert WordVectors(embeddings).pool(texts) == pytest.approx(unchunked, rel=1e-4)


def test_network_learns_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8_000, 2))
    true_probs = np.where(points[:, 0] * points[:, 1] > 0, 0.9, 0.1)
    network = Network.fit(
        points[:6_000], (rng.random(8_000) < true_probs)[:6_000].astype(int)
    )
    predicted = network.probabilities(points[6_000:])
    assert np.mean((predicted > 0.5) == (true_probs[6_000:] > 0.5)) > 0.93
    is_positive = predicted > 0.5
    assert predicted[is_positive].mean() == pytest.approx(
        true_probs[6_000:][is_positive].mean(), abs=0.12
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)
