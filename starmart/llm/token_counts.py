"""Count tokens with a tokenizer compiled to finite-state transducers, without producing token ids.

The two transducers in :mod:`starmart.llm.transducers` run in sequence: the first splits a batch of
texts into pieces, and the second counts the tokens in each distinct piece.

Texts are never truncated, and empty input produces empty output.
"""

import json
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import splitter
from starmart.llm.arrays import lengths_to_offsets, binary_to_ragged
from starmart.llm.corpus import null_to_empty
from starmart.llm.transducers import MergeTransducer, splitter_states
from starmart.llm.workers import apply_text_model
from starmart.sources.files import read_text

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TokenCounter:
    """Counts byte-level BPE tokens for the given ``merges`` and ``special_tokens``."""

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ):
        self._merges = merges
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenCounter":
        """Load a ``tokenizers`` file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(read_text(spark, path))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = (value for value in range(256) if value not in _PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=256))
        raw_merges = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in p)
            for p in pairs
        ]
        return cls(merges, [token["content"] for token in config["added_tokens"]])

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text. Each special token counts as one token."""
        if not self._special:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._special)
        n_segments = segments.value_lengths().to_numpy()
        token_offsets = lengths_to_offsets(self._count_ordinary(segments.flatten()))
        return pa.array(
            np.diff(token_offsets[lengths_to_offsets(n_segments)]) + n_segments - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data = binary_to_ragged(texts)
        symbols = splitter.classify_characters(data)
        bounds = symbols.piece_bounds(splitter_states(symbols.classes))
        distinct_pieces, indices = splitter.deduplicate_pieces(data.values, bounds)
        counts = self._transducer.count(binary_to_ragged(distinct_pieces))
        return np.diff(
            lengths_to_offsets(counts.take(indices))[
                np.searchsorted(bounds, data.bounds)
            ]
        )

    @cached_property
    def _transducer(self) -> MergeTransducer:
        return MergeTransducer(self._merges)


def token_count(text: Column | str, counter: TokenCounter) -> Column:
    """Return the token count of the full text, or 0 if it is null."""
    return apply_text_model(
        text, counter, TokenCounter.count, "long", slice_bytes=2 << 20
    )


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, including duplicates.

    Null text counts as zero bytes and tokens. Other columns are ignored, and there is no shuffle.
    """
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    n_tokens = token_count("text", counter)
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
