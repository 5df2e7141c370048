"""Byte-pair encoding (BPE) merges for a single piece of any length or a batch of short pieces."""

from collections.abc import Callable, Mapping
from heapq import heappop, heappush

import numpy as np

from starmart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

_SHORT_PIECE_BYTES = 48
_NO_MERGE = np.iinfo(np.int64).max

type RankOf = Callable[[bytes, bytes], int | None]


def merge_pairs(piece: bytes, get_rank: RankOf) -> list[bytes]:
    """Split into bytes and repeatedly merge the lowest-ranked adjacent pair, leftmost first.

    A heap and a linked list keep this O(n log n), even for a megabyte of text with no spaces.
    """
    size = len(piece)
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its left neighbour.
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = []

    def push_candidate(left: int) -> None:
        right = token_ends[left]
        if right < size:
            rank = get_rank(piece[left:right], piece[right : token_ends[right]])
            if rank is not None:
                heappush(merge_heap, (rank, left, right, token_ends[right]))

    for start in range(size - 1):
        push_candidate(start)
    while merge_heap:
        _, left, right, end = heappop(merge_heap)
        if token_ends[left] == right and token_ends[right] == end:
            token_ends[left], token_ends[right], prev_starts[end] = end, 0, left
            push_candidate(left)
            if left:
                push_candidate(prev_starts[left])
    return [
        piece[start : token_ends[start]] for start in range(size) if token_ends[start]
    ]


class PairMerger:
    """BPE merger for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._pair_ids = np.array(
            [*sorted(pairs), (_NO_MERGE, _NO_MERGE)]
        ).T.copy()

    def merge(self, pieces: Ragged) -> Ragged:
        """Return the token ids of each piece. Short pieces are batched by current token count."""
        ids = self._byte_ids.take(pieces.values)
        starts = pieces.bounds[:-1]
        counts = pieces.lengths
        is_long = counts > _SHORT_PIECE_BYTES
        for n_tokens in range(counts[~is_long].max(initial=0), 1, -1):
            rows = np.flatnonzero(counts == n_tokens)
            tokens = ids[starts[rows, None] + np.arange(n_tokens)]
            pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
            indices = np.searchsorted(self._pairs, pairs)
            pair_ids = np.where(
                self._pairs[indices] == pairs, self._pair_ids[indices], _NO_MERGE
            )
            offset_from_best = np.arange(n_tokens - 1) - pair_ids.argmin(
                axis=1, keepdims=True
            )
            merged = np.choose(
                np.sign(offset_from_best) + 1, [tokens[:, :-1], pair_ids, tokens[:, 1:]]
            )
            can_merge = pair_ids.min(axis=1) < _NO_MERGE
            ids[starts[rows[can_merge], None] + np.arange(n_tokens - 1)] = merged[
                can_merge
            ]
            counts[rows[can_merge]] -= 1

        for row in np.flatnonzero(is_long):
            piece = pieces.values[starts[row] :][: counts[row]].tobytes()
            parts = merge_pairs(
                piece, lambda left, right: self._ranks.get(left + right)
            )
            ids[starts[row] :][: len(parts)] = [self._ranks[part] for part in parts]
            counts[row] = len(parts)
        return Ragged(
            ids[concat_ranges(starts, counts)].astype(np.int32),
            lengths_to_offsets(counts),
        )
