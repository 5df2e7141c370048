"""Byte-level BPE encoding and decoding, compatible with tiktoken.

:mod:`starmart.llm.splitter` pre-tokenises a whole batch into pieces at once. BPE merges run only on
distinct pieces, and the results go into a bounded cache that each worker reuses across tasks. No
shuffle is needed.

Every function returns one row per input row and preserves its ``doc_id``; other columns are
ignored. Null text produces no tokens, and special token strings are encoded as ordinary text.

Texts are never truncated, duplicate rows are encoded identically, and empty input returns no rows.
"""

from base64 import b64decode
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm import splitter
from starmart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    binary_to_ragged,
    lists_to_ragged,
)
from starmart.llm.corpus import sanitise_text
from starmart.llm.pair_merging import PairMerger
from starmart.llm.workers import Batches, map_batches, iter_row_slices, iter_text_slices
from starmart.sources.files import read_text

# About 50 MB per worker.
MAX_CACHED_PIECES = 250_000
_ENCODED_SCHEMA = "ids array<int>, offsets array<int>"


class ByteBpe:
    """A byte-level BPE tokeniser in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("Ranks must count from 0 without gaps")
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._merger = PairMerger(ranks)
        self._tokens = {
            token: np.int32(rank).tobytes() for token, rank in ranks.items()
        }
        self._cache: dict[bytes, bytes] = {}
        self._spellings = binary_to_ragged(pa.array(sorted(ranks, key=ranks.get)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        entries = (
            line.split(" ") for line in read_text(spark, path).splitlines() if line
        )
        return cls({b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids."""
        data = binary_to_ragged(texts)
        symbols = splitter.classify_characters(data)
        bounds = symbols.piece_bounds(splitter.scan_states(symbols.classes))
        unique_pieces, inverse_indices = splitter.deduplicate_pieces(
            data.values, bounds
        )
        packed = binary_to_ragged(
            pa.array(self._packed_ids(unique_pieces), pa.binary())
        )
        piece_ids = Ragged(packed.values.view(np.int32), packed.bounds // 4).take(
            inverse_indices
        )
        return Ragged(
            piece_ids.values, piece_ids.bounds[np.searchsorted(bounds, data.bounds)]
        )

    def offsets(self, ids: Ragged) -> Ragged:
        """Return the starting byte offset of each token within its text."""
        starts = lengths_to_offsets(self._spellings.lengths.take(ids.values))
        relative_offsets = starts[:-1] - np.repeat(starts[ids.bounds[:-1]], ids.lengths)
        return Ragged(relative_offsets.astype(np.int32), ids.bounds)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes."""
        if ((ids.values < 0) | (ids.values >= len(self._tokens))).any():
            raise ValueError("An id is not in the vocabulary")
        tokens = self._spellings.take(ids.values)
        return (
            Ragged(tokens.values, tokens.bounds[ids.bounds])
            .as_binary()
            .cast(pa.binary())
        )

    def _packed_ids(self, unique_pieces: pa.Array) -> list[bytes]:
        """Return each piece's token ids packed as bytes. A full cache resets to the vocabulary."""
        if not 0 < len(self._cache) < len(self._tokens) + MAX_CACHED_PIECES:
            self._cache = dict(self._tokens)
        pieces = _as_list(unique_pieces)
        packed = list(map(self._cache.get, pieces))
        if cache_misses := [index for index, ids in enumerate(packed) if ids is None]:
            merged = self._merger.merge(
                binary_to_ragged(unique_pieces).take(np.array(cache_misses))
            )
            new_packed_ids = Ragged(
                merged.values.view(np.uint8), 4 * merged.bounds
            ).as_binary()
            for index, ids in zip(cache_misses, _as_list(new_packed_ids)):
                self._cache[pieces[index]] = packed[index] = ids
        return packed


def encode(
    docs: DataFrame, tokeniser: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Encode each document as token ``ids`` with their starting UTF-8 byte ``offsets``.

    ``with_decoded`` adds the output of :func:`decode` without a second JVM-Python round trip.
    """
    tokeniser_bc = docs.sparkSession.sparkContext.broadcast(tokeniser)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                ids = tokeniser_bc.value.encode(texts)
                columns = {
                    "ids": ids.as_lists(),
                    "offsets": tokeniser_bc.value.offsets(ids).as_lists(),
                }
                if with_decoded:
                    columns["decoded"] = tokeniser_bc.value.decode(ids)
                yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], **columns})

    texts = docs.select(
        docs["doc_id"].cast("long"), sanitise_text("text").alias("text")
    )
    return map_batches(
        texts,
        encode_batches,
        f"doc_id long, {_ENCODED_SCHEMA}" + ", decoded binary" * with_decoded,
    )


def decode(encoded: DataFrame, tokeniser: ByteBpe) -> DataFrame:
    """Decode each row's ``ids`` to bytes. Null gives empty bytes; an unknown id raises an error."""
    tokeniser_bc = encoded.sparkSession.sparkContext.broadcast(tokeniser)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in iter_row_slices(lists_to_ragged(batch["ids"]).lengths):
                decoded = tokeniser_bc.value.decode(
                    lists_to_ragged(batch["ids"][row_slice])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    ids = encoded.select(encoded["doc_id"].cast("long"), "ids")
    return map_batches(ids, decode_batches, "doc_id long, decoded binary")


def _as_list(binaries: pa.Array) -> list[bytes]:
    return binaries.to_numpy(zero_copy_only=False).tolist()
