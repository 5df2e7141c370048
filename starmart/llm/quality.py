"""Score text quality using pooled random-indexing vectors and a small calibrated neural network.

Word vectors are trained unsupervised on the full corpus. Only the network is fitted on a sample,
capped at ``max_examples`` labelled documents. Scores depend only on the text, and texts are never
shuffled. Null text is treated as empty, and duplicate rows get identical scores.

Texts are never truncated, and empty input produces empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import Ragged, lists_to_ragged
from starmart.llm.network import Network
from starmart.llm.word_vectors import FEATURES, WordVectors
from starmart.llm.workers import apply_text_model
from starmart.operators.sizing import repartition_if_small
from starmart.sources.scratch import materialise

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Classifier that predicts the probability of a text having quality label 1."""

    vectors: WordVectors
    network: Network

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityModel":
        """Train on a corpus and ``labels`` containing ``doc_id`` and a ``quality`` of 0 or 1.

        Invalid labels and labels with no matching document are ignored. Conflicting labels resolve
        to 0. See :meth:`Network.fit` for how single-class or empty training sets are handled.
        """
        vectors = WordVectors.learn(repartition_if_small(docs.select("text")))
        valid_labels = labels.filter(F.col("quality").isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(
            F.min("quality").alias("quality")
        )
        matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_labels = F.broadcast(_sample(materialise(matched_labels), max_examples))
        features = apply_text_model("text", vectors, _pool_features, "array<float>")
        examples = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .select("doc_id", "quality", features.alias("features"))
            .groupBy("doc_id", "quality")
            .agg(F.min("features").alias("features"))
            .select(F.xxhash64("doc_id").alias("lot"), "quality", "features")
            .toArrow()
            .sort_by("lot")
        )
        matrix = lists_to_ragged(examples["features"].combine_chunks()).values.reshape(
            -1, FEATURES
        )
        return cls(vectors, Network.fit(matrix, examples["quality"].to_numpy()))

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability of label 1. Texts with no tokens score 0."""
        return apply_text_model(text, self, QualityModel._scores, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = self.vectors.pool(texts)
        return pa.array(self.network.probabilities(features) * features.any(axis=1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. Other columns are ignored."""
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.score("text").alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score("text") >= min_score)


def _sample(labels: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest id hashes, prefiltering to reduce the top-k input."""
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    fraction = (2 * size + 100) / max(labels.count(), 1)
    return (
        labels.filter(sample_key < fraction).orderBy(sample_key, "doc_id").limit(size)
    )


def _pool_features(vectors: WordVectors, texts: pa.Array) -> pa.Array:
    return Ragged(
        vectors.pool(texts).ravel(), FEATURES * np.arange(len(texts) + 1)
    ).as_lists()
