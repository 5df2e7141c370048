"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every token has a fixed, sparse, random index vector derived from its hash. Its context vector is
the sum of the index vectors of all its neighbours in the corpus, so tokens in similar contexts get
similar vectors, in one pass and without a co-occurrence matrix. Tokens are unnormalised words, runs
of punctuation and runs of line breaks. They are hashed to a fixed number of rows, so the model does
not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.arrays import Ragged, binary_to_ragged, hash_runs
from starmart.llm.corpus import sanitise_text
from starmart.llm.workers import Batches, sum_over_partitions, iter_text_slices

ROWS = 1 << 15
# Half of the dimensions describe the left neighbours and half the right ones.
DIMENSIONS = 32
# Token distances at which the autocorrelation of a document's vectors is computed.
_LAGS = (1, 2)
FEATURES = 2 * DIMENSIONS + len(_LAGS) + 3
_TOKENS_AT_ONCE = 1 << 14


def _classify_byte(value: int) -> int:
    character = chr(value)
    if value >= 0x80 or character.isalnum():
        return 1
    return 2 if character in "\r\n" else 0 if character.isspace() else 3


_KINDS = np.array([_classify_byte(value) for value in range(256)], np.uint8)


@dataclass(frozen=True)
class WordVectors:
    """A table of L2-normalised context vectors. Rows not seen in the corpus are zero."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> "WordVectors":
        """Fit vectors on all texts. Integer sums make the result independent of partitioning."""
        texts = docs.select(sanitise_text("text").alias("text"))
        sums = sum_over_partitions(
            texts, _sum_context_vectors, (ROWS, DIMENSIONS)
        ).astype(np.float64)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return cls((sums / np.maximum(norms, 1)).astype(np.float32))

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all tokens of each text into ``FEATURES`` values, or zeros if it has no tokens.

        The features are the mean, standard deviation and lagged autocorrelation of the vectors, the
        ratios of distinct unigrams and bigrams, and the log token count.
        """
        features = np.zeros((len(texts), FEATURES), np.float32)
        for index, tokens in enumerate(_tokens(texts).rows()):
            if len(tokens):
                features[index] = self._pool_one(tokens)
        return features

    def _pool_one(self, tokens: np.ndarray) -> np.ndarray:
        count = len(tokens)
        rows = _token_row_indices(tokens)
        moments = np.zeros((2, DIMENSIONS))
        lag_products = np.zeros(len(_LAGS))
        for start in range(0, count, _TOKENS_AT_ONCE):
            window = self.table.take(
                rows[start : start + _TOKENS_AT_ONCE + max(_LAGS)], axis=0
            )
            chunk = window[:_TOKENS_AT_ONCE]
            moments += np.einsum("ij->j", chunk), np.einsum("ij,ij->j", chunk, chunk)
            for index, lag in enumerate(_LAGS):
                shifted = window[lag : lag + len(chunk)]
                lag_products[index] += np.einsum(
                    "ij,ij->", chunk[: len(shifted)], shifted
                )
        mean, mean_square = moments / count
        std = np.sqrt(np.maximum(mean_square - mean**2, 0))
        distinct_ratios = [
            _count_distinct(tokens) / count,
            _count_distinct(3 * tokens[1:] + tokens[:-1]) / count,
        ]
        return np.concatenate(
            [mean, std, lag_products / count, distinct_ratios, [np.log1p(count)]]
        )


def _tokens(texts: pa.Array) -> Ragged:
    return hash_runs(binary_to_ragged(texts), _KINDS)


def _token_row_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (ROWS - 1)


def _count_distinct(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return 1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])


def _sum_context_vectors(batches: Batches) -> np.ndarray:
    """Sum the index vectors of each token's neighbours.

    An index vector has one +1 and one -1, at positions given by two bit fields of the token hash.
    """
    half_dim = DIMENSIONS // 2
    sums = np.zeros(ROWS * DIMENSIONS, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            tokens, bounds = _tokens(texts)
            has_left = np.ones(len(tokens) + 1, bool)
            has_left[bounds] = False
            right_indices = np.flatnonzero(has_left)
            pairs = tokens[right_indices - 1], tokens[right_indices]
            for side, (neighbour, word) in enumerate((pairs, pairs[::-1])):
                offsets = _token_row_indices(word) * DIMENSIONS + side * half_dim
                for shift, sign in ((32, 1), (48, -1)):
                    np.add.at(
                        sums,
                        offsets + (neighbour.view(np.int64) >> shift & half_dim - 1),
                        sign,
                    )
    return sums
