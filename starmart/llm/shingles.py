"""Compute 64-bit word shingle hashes, with words as defined in :mod:`starmart.llm.corpus`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    binary_to_ragged,
    hash_runs,
    mix64,
    concat_ranges,
)

_IS_WORD_BYTE = np.array(
    [value >= 0x80 or chr(value).isalnum() for value in range(256)], np.uint8
)


def hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash all ``width``-word shingles, keeping duplicates. Shorter non-empty texts yield one."""
    words = hash_runs(binary_to_ragged(pc.ascii_lower(texts)), _IS_WORD_BYTE)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], width - 1), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(counts))
    return Ragged(
        mix64(window_hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sorted_hashes = map(np.sort, hash_shingles(texts, width).rows())
    return [
        row[np.append(True, row[1:] != row[:-1])[: len(row)]] for row in sorted_hashes
    ]
