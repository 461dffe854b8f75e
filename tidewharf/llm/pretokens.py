r"""Pre-tokenize texts for byte-level BPE without a regular expression.

The pre-tokens match those of the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Every byte is assigned a class, which also encodes the pattern's limited lookahead. Each class maps
to a transition function of a small state machine. Function composition is associative, so the
states of a whole chunk come from a parallel prefix scan instead of a loop over its bytes.
"""

from enum import IntEnum
from itertools import product

import numpy as np

from tidewharf.llm.slabs import WHITE_SPACE, Bytes, CharacterClasses

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class ByteClass(IntEnum):
    """The class of a byte. The `LAST_*` classes mark whitespace followed by non-whitespace."""

    SYMBOL = 0
    LETTER = 1
    NUMBER = 2
    BLANK = 3
    LAST_BLANK = 4
    LAST_SPACE = 5
    CONTRACTION_MARK = 6
    CONTRACTION_LETTER = 7


class State(IntEnum):
    """The type of pre-token currently being scanned."""

    ENDED = 0
    SYMBOLS = 1
    LETTERS = 2
    NUMBERS = 3
    BLANKS = 4
    LEADING_SPACE = 5
    CONTRACTION = 6


_RUN_STATES = {
    ByteClass.SYMBOL: State.SYMBOLS,
    ByteClass.CONTRACTION_MARK: State.SYMBOLS,
    ByteClass.LETTER: State.LETTERS,
    ByteClass.CONTRACTION_LETTER: State.LETTERS,
    ByteClass.NUMBER: State.NUMBERS,
}


def _transition(state: State, byte_class: ByteClass) -> tuple[State, bool]:
    """Return the next state and whether the byte starts a new pre-token."""
    match byte_class:
        case ByteClass.BLANK:
            return State.BLANKS, state != State.BLANKS
        case ByteClass.LAST_BLANK:
            return State.ENDED, True
        case ByteClass.LAST_SPACE:
            return State.LEADING_SPACE, True
        case ByteClass.CONTRACTION_MARK if state not in (
            State.SYMBOLS,
            State.LEADING_SPACE,
        ):
            return State.CONTRACTION, True
        case ByteClass.CONTRACTION_LETTER if state == State.CONTRACTION:
            return State.CONTRACTION, False
    return _RUN_STATES[byte_class], state not in (
        _RUN_STATES[byte_class],
        State.LEADING_SPACE,
    )


class PreTokenizer:
    """A table-driven state machine that finds pre-token boundaries.

    Transition functions have integer ids. Constant functions come first, so that their id equals
    the state they return.
    """

    def __init__(self):
        self._classes = CharacterClasses(
            ByteClass.LETTER, ByteClass.NUMBER, {ByteClass.BLANK: WHITE_SPACE}
        )
        transitions = [
            tuple(_transition(state, byte_class)[0] for state in State)
            for byte_class in ByteClass
        ]
        function_ids = _composition_closure(
            [(state,) * len(State) for state in State] + transitions
        )
        self._function_of = np.array(
            [function_ids[transition] for transition in transitions], np.uint8
        )
        self._composed = np.array(
            [
                [function_ids[_compose(first, second)] for second in function_ids]
                for first in function_ids
            ],
            np.uint8,
        )
        self._starts_piece = np.array(
            [[_transition(s, byte_class)[1] for byte_class in ByteClass] for s in State]
        )

    def piece_offsets(self, texts: Bytes) -> np.ndarray:
        """Return each pre-token's byte offset, then the end offset. Texts must be valid UTF-8."""
        is_text_start = np.zeros(len(texts.data) + 1, bool)
        is_text_start[texts.offsets] = True
        byte_classes = self._kinds(texts, is_text_start)
        prev_states = np.roll(self._states(byte_classes, is_text_start[:-1]), 1)
        prev_states[is_text_start[:-1]] = State.ENDED
        is_token_start = self._starts_piece.ravel().take(
            prev_states * np.uint8(len(ByteClass)) + byte_classes
        )
        return np.append(
            np.flatnonzero(is_token_start & (texts.data & 0xC0 != 0x80)),
            len(texts.data),
        )

    def _kinds(self, texts: Bytes, is_text_start: np.ndarray) -> np.ndarray:
        data = texts.data
        byte_classes = self._classes.of_bytes(data)

        whitespace = np.flatnonzero(byte_classes == ByteClass.BLANK)
        next_pos = (
            whitespace + 1 + (data[whitespace] >= 0xC0) + (data[whitespace] >= 0xE0)
        )
        run_ends = whitespace[
            ~is_text_start[next_pos]
            & (byte_classes.take(next_pos, mode="clip") != ByteClass.BLANK)
        ]
        byte_classes[run_ends] = np.where(
            data[run_ends] == ord(" "), ByteClass.LAST_SPACE, ByteClass.LAST_BLANK
        )

        apostrophes = np.flatnonzero(data == ord("'"))
        for suffix in CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_start[starts + offset]]
                starts = starts[data[starts + offset] == letter]
            byte_classes[starts] = ByteClass.CONTRACTION_MARK
            byte_classes[starts + 1] = byte_classes[starts + len(suffix)] = (
                ByteClass.CONTRACTION_LETTER
            )
        return byte_classes

    def _states(
        self, byte_classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Compute the state after each byte with a Hillis-Steele scan of the transition functions.

        A constant function does not depend on earlier bytes, so each pass visits only the others.
        """
        function_ids = self._function_of.take(byte_classes)
        function_ids[is_text_start] = self._composed[
            State.ENDED, function_ids[is_text_start]
        ]
        unresolved = np.flatnonzero(function_ids >= len(State))
        stride = 1
        while len(unresolved):
            previous = function_ids[unresolved - stride]
            current = function_ids[unresolved]
            function_ids[unresolved] = self._composed[previous, current]
            unresolved = unresolved[function_ids[unresolved] >= len(State)]
            stride = 2 * stride
        return function_ids


def _compose(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(functions: list[tuple]) -> dict[tuple, int]:
    """Assign sequential ids to `functions`, followed by all of their compositions."""
    closure = dict.fromkeys(functions)
    while (
        new_functions := {_compose(*pair) for pair in product(closure, repeat=2)}
        - closure.keys()
    ):
        closure |= dict.fromkeys(sorted(new_functions))
    return {function: function_id for function_id, function in enumerate(closure)}
