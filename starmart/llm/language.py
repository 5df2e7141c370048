"""Language identification with a mixture model, based on Lui, Lau and Baldwin (2014).

Each language has a distribution over hashed byte n-grams, estimated from all labelled texts. A text
is split into short segments, each assumed to be monolingual. Expectation-maximisation (EM) finds
the maximum-likelihood mixture weights. Languages are then added greedily, in descending order of
weight, while the gain in log likelihood exceeds the penalty for an extra language.

The model uses 0.5 MB per language regardless of corpus size, and texts are never shuffled.

Texts are never truncated, and empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    binary_to_ragged,
    concat_ranges,
)
from starmart.llm.corpus import sanitise_text
from starmart.llm.workers import (
    Batches,
    sum_over_partitions,
    apply_text_model,
    iter_text_slices,
)
from starmart.operators.sizing import repartition_if_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_BYTES = (2, 4)
SEGMENT_BYTES = 48

_BUCKET_BITS = 17
_SMOOTHING = 0.1
_EM_STEPS = 8
# Log-likelihood penalty per extra language, added to the Bayesian information criterion penalty.
_LANGUAGE_PENALTY = 6.0
# Cap on the log-likelihood ratio that a single segment can contribute against a language.
_MAX_EVIDENCE = 30.0
_SPACE = ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [
        b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else _SPACE
        for b in range(256)
    ],
    np.uint8,
)
_RESULT_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Language identifier holding n-gram bucket log probabilities, one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> "LanguageModel":
        """Train on n-gram counts from rows with a non-null ``lang``, including duplicate rows."""
        labelled = docs.filter(F.isnotnull("lang")).select(
            "lang", sanitise_text("text").alias("text")
        )
        lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
        languages = sorted(lang for (lang,) in lang_rows)
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} values")
        shape = (len(languages), 1 << _BUCKET_BITS)
        counts = sum_over_partitions(
            repartition_if_small(labelled), partial(_count_ngrams, languages), shape
        )
        observed_indices = np.flatnonzero(counts.any(axis=1))
        smoothed = counts[observed_indices].astype(np.float32) + _SMOOTHING
        smoothed /= smoothed.sum(axis=1, keepdims=True)
        return cls(
            tuple(languages[index] for index in observed_indices), np.log(smoothed)
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the primary ``lang``, ``score`` and ``mixture`` (by descending share).

        The score is the primary language's mean posterior probability across segments, so it is low
        for mixed or ambiguous texts. Null texts and texts with no letters return ``und`` with score
        0 and an empty mixture, as do all texts if the model has no languages.
        """
        return apply_text_model(text, self, LanguageModel._identify, _RESULT_SCHEMA)

    def _identify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.languages, UNDETERMINED])
        weights = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if len(valid_rows) and self.languages:
            segments = self._segment_likelihoods(texts.take(valid_rows))
            weights[valid_rows, :-1] = _select_languages(segments).T
            posteriors = _sum_by_text(
                segments, segments.values / segments.values.sum(axis=0)
            )
            primary_indices = weights[valid_rows].argmax(axis=1)
            scores[valid_rows] = np.minimum(
                posteriors[primary_indices, range(len(valid_rows))] / segments.lengths,
                1,
            )

        order = np.argsort(-weights, axis=1, kind="stable")
        sorted_weights = np.take_along_axis(weights, order, axis=1)
        is_selected = sorted_weights > 0
        fields = [
            labels.take(order[is_selected]),
            pa.array(sorted_weights[is_selected]),
        ]
        components = pa.StructArray.from_arrays(fields, ["lang", "share"])
        mixtures = Ragged(
            components, lengths_to_offsets(is_selected.sum(axis=1))
        ).as_lists()
        langs = labels.take(
            np.where(is_selected[:, 0], order[:, 0], len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [langs, scores, mixtures], ["lang", "score", "mixture"]
        )

    def _segment_likelihoods(self, texts: pa.Array) -> Ragged:
        """Return each segment's likelihood per language, relative to its most likely language."""
        normalised = _normalise_texts(texts)
        segment_counts = -(-normalised.lengths // SEGMENT_BYTES)
        text_start, text_length, n_segments = (
            np.repeat(column, segment_counts)
            for column in (normalised.bounds[:-1], normalised.lengths, segment_counts)
        )
        segment_starts = (
            text_start + concat_ranges(0, segment_counts) * text_length // n_segments
        )
        log_likelihoods = np.zeros((len(self.languages), len(segment_starts)))
        for buckets in _hash_ngrams(normalised):
            for row, log_probs in zip(log_likelihoods, self.log_probabilities):
                row += np.add.reduceat(log_probs.take(buckets), segment_starts)
        # Correct for overlapping n-grams, which count each byte sum(NGRAM_BYTES) times.
        log_ratios = (log_likelihoods - log_likelihoods.max(axis=0)) / sum(NGRAM_BYTES)
        return Ragged(
            np.exp(np.maximum(log_ratios, -_MAX_EVIDENCE)),
            lengths_to_offsets(segment_counts),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.identify` for each row.

    Duplicate rows get identical results, ties are broken by language name, and other columns are
    ignored.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    return texts.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )


def _select_languages(segments: Ragged) -> np.ndarray:
    """Select languages by penalised likelihood and return a (language, text) weight matrix."""
    n_languages = len(segments.values)
    n_texts = len(segments.lengths)
    full_weights, _ = _run_em(segments, np.ones((n_languages, n_texts), bool))
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    penalty = _LANGUAGE_PENALTY + np.log(segments.lengths) / 2
    weights, best_log_likelihood = _run_em(segments, rank < 1, steps=0)

    active_texts = np.arange(n_texts)
    for n_components in range(2, n_languages + 1):
        lengths = segments.lengths[active_texts]
        columns = concat_ranges(segments.bounds[active_texts], lengths)
        subset = Ragged(segments.values[:, columns], lengths_to_offsets(lengths))
        new_weights, log_likelihood = _run_em(
            subset, rank[:, active_texts] < n_components
        )
        improved = (
            log_likelihood - best_log_likelihood[active_texts] > penalty[active_texts]
        )
        active_texts = active_texts[improved]
        if not len(active_texts):
            break
        weights[:, active_texts], best_log_likelihood[active_texts] = (
            new_weights[:, improved],
            log_likelihood[improved],
        )
    return weights


def _run_em(
    segments: Ragged, language_mask: np.ndarray, steps: int = _EM_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM over all texts and return their mixture weights and log likelihoods."""
    lengths = segments.lengths
    weights = language_mask / language_mask.sum(axis=0)
    for _ in range(steps):
        joint = np.repeat(weights, lengths, axis=1) * segments.values
        weights = _sum_by_text(segments, joint / joint.sum(axis=0)) / lengths
    marginal = (np.repeat(weights, lengths, axis=1) * segments.values).sum(axis=0)
    return weights, _sum_by_text(segments, np.log(marginal))


def _sum_by_text(segments: Ragged, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, segments.bounds[:-1], axis=-1)


def _normalise_texts(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, append a space and collapse non-letter ASCII runs to one space."""
    data, offsets = binary_to_ragged(texts)
    normalised = np.insert(_BYTE_NORMALISATION_TABLE.take(data), offsets[1:], _SPACE)
    keep_mask = normalised != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_indices = np.flatnonzero(keep_mask)
    return Ragged(
        normalised[keep_indices],
        np.searchsorted(keep_indices, offsets + np.arange(len(offsets))),
    )


def _hash_ngrams(normalised: Ragged) -> list[np.ndarray]:
    """Hash the n-gram ending at each byte to a bucket, for each size. Left-pad texts with spaces."""
    padded = np.concatenate([np.full(3, _SPACE, np.uint8), normalised.values])
    windows = np.ndarray(len(normalised.values), ">u4", padded, strides=(1,)).astype(
        np.uint32
    )
    for n_bytes in (1, 2, 3):
        positions = normalised.bounds[:-1][normalised.lengths >= n_bytes] + n_bytes - 1
        windows[positions] = windows[positions] & (256**n_bytes - 1) | (
            0x20202020 >> 8 * n_bytes << 8 * n_bytes
        )
    # Knuth's multiplicative hash.
    hashes = (
        (windows & (256**size - 1)) * np.uint32(2654435761) for size in NGRAM_BYTES
    )
    return [(hashed >> 32 - _BUCKET_BITS).astype(np.intp) for hashed in hashes]


def _count_ngrams(languages: list[str], batches: Batches) -> np.ndarray:
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.int64)
    for batch in batches:
        lang_indices = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.intp)
        )
        for rows, texts in iter_text_slices(batch["text"]):
            normalised = _normalise_texts(texts)
            row_offsets = np.repeat(
                lang_indices[rows] << _BUCKET_BITS, normalised.lengths
            )
            for buckets in _hash_ngrams(normalised):
                np.add.at(counts.ravel(), row_offsets + buckets, 1)
    return counts
