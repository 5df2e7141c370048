"""The two deterministic transducers of a byte-level BPE tokenizer, vectorised across chunks.

A chunk's entry state is not known in advance, so it is run from every state. That gives a map from
entry state to exit state and emitted token count. These maps compose associatively, so a parallel
prefix scan recovers the actual states and totals (Mytkowicz, Musuvathi and Schulte, 2014).
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

import numpy as np

from starmart.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from starmart.llm.pair_merging import merge_pairs
from starmart.llm.splitter import NEXT_STATE, State

CHUNK_LENGTH = 64
# The transition cache is cleared once it exceeds this size, to bound worker memory.
MAX_TRANSITIONS = 800_000
_LANES = 1 << 15


def prefix_scan_maps(
    exit_states: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state and cumulative token count after each chunk.

    Both inputs are indexed by entry state and then by chunk. The first chunk starts in state 0, and
    each pass doubles the number of chunks that a map covers.
    """
    exit_states, emitted = exit_states.copy(), emitted.copy()
    for stride in (
        1 << power for power in range((exit_states.shape[1] - 1).bit_length())
    ):
        mid_states = exit_states[:, :-stride].astype(np.intp)
        right_emitted = np.take_along_axis(emitted[:, stride:], mid_states, axis=0)
        emitted[:, stride:] = emitted[:, :-stride] + right_emitted
        exit_states[:, stride:] = np.take_along_axis(
            exit_states[:, stride:], mid_states, axis=0
        )
    return exit_states[0], emitted[0]


def splitter_states(
    classes: np.ndarray, chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Return the splitter state before each symbol. Chunks need not align with piece boundaries."""
    padded = np.pad(classes, (0, -len(classes) % chunk_length))
    row_offsets = np.ascontiguousarray(padded.reshape(-1, chunk_length).T) * len(State)
    exit_states = np.arange(len(State), dtype=np.uint8)[:, None]
    for offsets in row_offsets:
        exit_states = NEXT_STATE.take(offsets + exit_states)
        # Once all entry states have converged in every chunk, a single row is enough.
        if (exit_states == exit_states[0]).all():
            exit_states = exit_states[:1]
    exit_states = np.broadcast_to(exit_states, (len(State), row_offsets.shape[1]))
    chunk_end_states, _ = prefix_scan_maps(exit_states, np.zeros_like(exit_states))

    states = np.empty_like(row_offsets)
    states[0] = np.insert(chunk_end_states[:-1], 0, State.CLOSED)
    for position in range(1, chunk_length):
        states[position] = NEXT_STATE.take(
            row_offsets[position - 1] + states[position - 1]
        )
    return states.T.ravel()[: len(classes)]


class MergeTransducer:
    """Counts a piece's tokens byte by byte. Each transition emits a count of finalised tokens.

    A state is the suffix of the text whose tokenisation can still change. There are too many states
    to enumerate, so transitions are compiled lazily from the merges.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], capacity: int = MAX_TRANSITIONS
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._unfinished = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._longest = max(map(len, self._unfinished), default=0)
        self._token_ends = lru_cache(1 << 15)(self._ends_of_tokens)
        self._capacity = capacity
        self._forget()

    def count(self, pieces: Ragged, chunk_length: int = CHUNK_LENGTH) -> np.ndarray:
        """Return the token count of each piece. Pieces that fit in one chunk need no state map."""
        is_long = pieces.lengths > chunk_length
        starts = pieces.bounds[:-1]
        emitted, pending, _ = self._run(
            pieces.values, starts, np.where(is_long, 0, pieces.lengths)
        )
        if is_long.any():
            long_pieces = pieces.take(np.flatnonzero(is_long))
            emitted[is_long] = self._count_by_chunks(long_pieces, chunk_length)
        return emitted + pending

    def _count_by_chunks(self, pieces: Ragged, chunk_length: int) -> np.ndarray:
        """Count tokens by chunk. Entry states are suffixes of the prior text, indexed by length."""
        n_chunks = -(-pieces.lengths // chunk_length)
        piece_starts = np.repeat(pieces.bounds[:-1], n_chunks)
        piece_ends = np.repeat(pieces.bounds[1:], n_chunks)
        starts = piece_starts + chunk_length * concat_ranges(0, n_chunks)
        ends = np.minimum(starts + chunk_length, piece_ends)

        exit_states = totals = np.zeros((0, len(starts)), np.int64)
        while len(exit_states) <= exit_states.max(initial=0):
            entry_states = np.arange(len(exit_states), exit_states.max(initial=0) + 1)
            span_starts = np.maximum(starts - entry_states[:, None], piece_starts)
            result = self._run(
                pieces.values, span_starts.ravel(), (ends - span_starts).ravel()
            )
            emitted, pending, buffered = result.reshape(3, *span_starts.shape)
            exit_states = np.vstack(
                [exit_states, np.where(ends == piece_ends, 0, buffered)]
            )
            totals = np.vstack(
                [totals, np.where(ends == piece_ends, emitted + pending, emitted)]
            )
        return np.diff(
            np.append(0, prefix_scan_maps(exit_states, totals)[1])[
                lengths_to_offsets(n_chunks)
            ]
        )

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count each span's emitted tokens, pending tokens and buffered bytes, in lockstep."""
        result = np.zeros((3, len(starts)), np.int64)
        by_length = np.argsort(lengths)
        for lanes in np.split(by_length, range(_LANES, len(by_length), _LANES)):
            lane_starts = starts[lanes]
            lane_lengths = lengths[lanes]
            states, emitted = np.zeros((2, len(lanes)), np.int64)
            for step in range(lane_lengths.max(initial=0)):
                if self._transitions > self._capacity:
                    suffixes = [self._tails[state] for state in states]
                    self._forget()
                    states = np.array(list(map(self._state, suffixes)))
                active = slice(np.searchsorted(lane_lengths, step, side="right"), None)
                transition_ids = self._transition(
                    states[active], data[lane_starts[active] + step]
                )
                states[active] = self._target[transition_ids]
                emitted[active] += self._emitted[transition_ids]
            result[:, lanes] = emitted, self._due[states], self._held[states]
        return result

    def _transition(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Look up transition ids, compiling any that are missing.

        The table is sparse, so it is indexed one nibble at a time. 0 means "not compiled".
        """
        while not (
            transition_ids := self._low[self._high[states, symbols >> 4], symbols & 15]
        ).all():
            for key in np.unique(
                (states * 256 + symbols)[transition_ids == 0]
            ).tolist():
                self._compile(*divmod(key, 256))
        return transition_ids

    def _compile(self, state: int, symbol: int) -> None:
        """Compile a transition that emits the leading tokens no further input can change.

        For any continuation, there is a token boundary either at the end of the text or at the
        start of a trailing partial token. Merges never cross that boundary, so the tokens before it
        are those of that prefix alone. The leading tokens common to all such prefixes are final.
        """
        text = self._tails[state] + bytes([symbol])
        ends = self._token_ends(text)
        n_final = len(ends)
        for boundary in range(max(len(text) - self._longest, 0), len(text)):
            if n_final and text[boundary:] in self._unfinished:
                prefix_ends = self._token_ends(text[:boundary])
                while ends[:n_final] != prefix_ends[:n_final]:
                    n_final -= 1

        transition_id = self._transitions = self._transitions + 1
        self._target[transition_id] = self._state(
            text[(0, *ends)[n_final] :], len(ends) - n_final
        )
        self._emitted[transition_id] = n_final
        if not self._high[state, symbol >> 4]:
            self._high[state, symbol >> 4] = transition_id
        self._low[self._high[state, symbol >> 4], symbol & 15] = transition_id

    def _state(self, suffix: bytes, pending: int | None = None) -> int:
        state_id = self._numbers.setdefault(suffix, len(self._tails))
        if state_id == len(self._tails):
            self._tails.append(suffix)
            self._due[state_id] = (
                len(self._token_ends(suffix)) if pending is None else pending
            )
            self._held[state_id] = len(suffix)
        return state_id

    def _forget(self) -> None:
        n_rows = self._capacity + 2 * _LANES + 2
        self._transitions, self._tails, self._numbers = 0, [b""], {b"": 0}
        self._high, self._low = np.zeros((2, n_rows, 16), np.int32)
        self._target, self._emitted, self._due, self._held = np.zeros(
            (4, n_rows), np.int32
        )

    def _ends_of_tokens(self, text: bytes) -> tuple[int, ...]:
        tokens = merge_pairs(text, lambda left, right: self._ranks.get((left, right)))
        return tuple(accumulate(map(len, tokens)))
