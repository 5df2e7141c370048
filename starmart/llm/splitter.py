r"""The GPT-2 style pre-tokeniser, implemented as a finite automaton over character classes.

It splits a text into the same pieces as the pattern below, without using a regular expression::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The pattern has one character of lookahead, so a transition can split before the current character,
the previous one, or both. Every text is terminated by ``END``, which resets the automaton.
"""

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import Ragged

Symbol = IntEnum(
    "Symbol", "END SPACE BLANK APOSTROPHE OTHER NUMBER LETTER STMD RV E L", start=0
)
State = IntEnum(
    "State",
    "CLOSED SPACE BLANK OTHERS NUMBERS LETTERS APOSTROPHE WANTS_E WANTS_L",
    start=0,
)
CUT_HERE, CUT_PREVIOUS = 1, 2

# BLANK is Unicode White_Space excluding the space. The letters are those used in contractions.
_SYMBOL_CHARACTERS = {
    Symbol.SPACE: " ",
    Symbol.BLANK: (
        "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
        "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
    ),
    Symbol.APOSTROPHE: "'",
    Symbol.STMD: "stmd",
    Symbol.RV: "rv",
    Symbol.E: "e",
    Symbol.L: "l",
}
_RUN_STATES = {
    Symbol.APOSTROPHE: State.OTHERS,
    Symbol.OTHER: State.OTHERS,
    Symbol.NUMBER: State.NUMBERS,
}
_CONTRACTION_STEPS = {
    (State.APOSTROPHE, Symbol.STMD): State.CLOSED,
    (State.APOSTROPHE, Symbol.RV): State.WANTS_E,
    (State.APOSTROPHE, Symbol.L): State.WANTS_L,
    (State.WANTS_E, Symbol.E): State.CLOSED,
    (State.WANTS_L, Symbol.L): State.CLOSED,
}


def _transition(state: State, symbol: Symbol) -> tuple[State, int]:
    """Return the next state and the transition's cut flags."""
    if (state, symbol) in _CONTRACTION_STEPS:
        return _CONTRACTION_STEPS[state, symbol], 0
    if state in (State.WANTS_E, State.WANTS_L):
        # Not a contraction: the apostrophe is its own piece and the previous letter starts a word.
        next_state, cut_flags = _transition(State.LETTERS, symbol)
        return next_state, cut_flags | CUT_PREVIOUS
    if symbol == Symbol.END:
        return State.CLOSED, CUT_HERE
    if symbol in (Symbol.SPACE, Symbol.BLANK):
        return State[symbol.name], (
            0 if state in (State.SPACE, State.BLANK) else CUT_HERE
        )

    run_state = _RUN_STATES.get(symbol, State.LETTERS)
    if state == State.SPACE:
        return run_state, CUT_PREVIOUS
    if run_state == (State.OTHERS if state == State.APOSTROPHE else state):
        return run_state, 0
    new_piece_state = State.APOSTROPHE if symbol == Symbol.APOSTROPHE else run_state
    return new_piece_state, CUT_HERE | (CUT_PREVIOUS if state == State.BLANK else 0)


_TRANSITIONS = np.array(
    [[_transition(state, symbol) for state in State] for symbol in Symbol]
)
# Both tables are indexed by symbol and then by state.
NEXT_STATE, CUTS = (_TRANSITIONS[:, :, field].astype(np.uint8) for field in range(2))


class Symbols(NamedTuple):
    """The character ``classes`` of a batch of texts and their starting byte ``offsets``."""

    classes: np.ndarray
    offsets: np.ndarray

    def piece_bounds(self, states_before: np.ndarray) -> np.ndarray:
        """Return each piece's offset, then the total length, given the state before each symbol."""
        cut_flags = CUTS.take(self.classes * len(State) + states_before)
        is_start = (cut_flags & CUT_HERE).astype(bool)
        is_start[:-1] |= cut_flags[1:] >= CUT_PREVIOUS
        is_start[:-1] &= self.classes[:-1] != Symbol.END
        return self.offsets[np.flatnonzero(is_start)]


def classify_characters(texts: Ragged) -> Symbols:
    """Map the characters of UTF-8 texts to symbols, appending ``END`` to each text."""
    code_points = np.frombuffer(
        str(texts.values.data, "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = np.flatnonzero(texts.values & 0xC0 != 0x80)
    ends = np.searchsorted(offsets, texts.bounds[1:])
    classes = np.insert(_build_class_table().take(code_points), ends, Symbol.END)
    return Symbols(classes, np.insert(offsets, ends, texts.bounds[1:]))


def scan_states(classes: np.ndarray) -> np.ndarray:
    """Compute the state before each symbol with a parallel prefix scan.

    Each symbol defines a transition function, and function composition is associative. Each pass
    doubles the span of text that a position's function covers (Hillis and Steele, 1986). A constant
    function is unaffected by earlier input, so the scan stops once all are constant.
    """
    functions, composition_table = _build_transition_monoid()
    is_constant = (functions == functions[:, :1]).all(axis=1)
    func_ids = np.insert(classes[:-1], 0, Symbol.END).astype(np.uint16)
    stride = 1
    while not is_constant.take(func_ids).all():
        func_ids[stride:] = composition_table.take(
            func_ids[:-stride] * len(functions) + func_ids[stride:]
        )
        stride *= 2
    return functions[:, 0].take(func_ids)


def deduplicate_pieces(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct pieces delimited by ``bounds`` and each piece's index into them."""
    encoded = Ragged(data, bounds).as_binary().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


@cache
def _build_class_table() -> np.ndarray:
    """Map each code point to a symbol. Uses Arrow, whose Unicode tables are newer than Python's."""
    code_points = np.arange(0x110000, dtype="<u4")
    encoded = np.frombuffer(
        str(code_points.data, "utf-32-le", "replace").encode(), np.uint8
    )
    bounds = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
    characters = Ragged(encoded, bounds).as_binary().cast(pa.large_string())
    table = np.full(len(code_points), Symbol.OTHER, np.uint8)
    table[np.asarray(pc.utf8_is_numeric(characters))] = Symbol.NUMBER
    table[np.asarray(pc.utf8_is_alpha(characters))] = Symbol.LETTER
    for symbol, members in _SYMBOL_CHARACTERS.items():
        table[list(map(ord, members))] = symbol
    return table


@cache
def _build_transition_monoid() -> tuple[np.ndarray, np.ndarray]:
    """Return all transition functions, single-symbol ones first, and their composition table.

    Entry ``[f, g]`` is the index of the function that applies ``f`` and then ``g``.
    """
    functions = [tuple(row) for row in NEXT_STATE.tolist()]
    for function in functions:
        successors = {tuple(row) for row in NEXT_STATE[:, function].tolist()}
        functions.extend(sorted(successors.difference(functions)))
    func_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [func_ids[tuple(g[state] for state in f)] for g in functions] for f in functions
    ]
    return np.array(functions, np.uint8), np.array(composition_table, np.uint16)
