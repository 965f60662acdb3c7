"""Tokens and their shapes, such as ``Xx`` for a capitalized word or ``9-9`` for ``555-0142``."""

from typing import NamedTuple

import numpy as np

from wordtide.llm.arrays import (
    GOLDEN_RATIO_64,
    UNICODE_PLANE_SIZE,
    code_points,
    lengths_to_offsets,
    is_run_start,
)

# Each of these characters is a separate token, as is a period at the end of a word.
_SEPARATORS = "\"'(),:;<=>?![]{}"
_LINE_END, _SPACE, _OTHER = b"\n \x7f"
_LENGTH_CLASSES = (1, 2, 3, 4, 5, 6, 8, 12, 16, 17, 20, 21, 32)


class Tokens(NamedTuple):
    """The tokens of a batch of newline-joined texts. Offsets are code point indices into the joined text.

    ``attributes`` has three rows of hashes: the shape, the character classes combined with the
    length class, and the lowercased word.
    """

    starts: np.ndarray
    ends: np.ndarray
    attributes: np.ndarray
    line_lengths: np.ndarray
    text_offsets: np.ndarray


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to shape symbol."""
    return np.array(
        [
            _classify_character(chr(codepoint))
            for codepoint in range(UNICODE_PLANE_SIZE)
        ],
        np.uint8,
    )


def tokenize(texts: list[str], char_classes: np.ndarray) -> Tokens:
    """Split texts on whitespace and separators."""
    codepoints = code_points("\n".join([*texts, "\n"]))
    symbols = char_classes.take(codepoints, mode="clip")
    is_whitespace = symbols <= _SPACE
    is_separator = np.isin(np.arange(128), code_points(_SEPARATORS)).take(symbols)
    is_separator[:-1] |= (symbols[:-1] == ord(".")) & (
        is_whitespace[1:] | is_separator[1:]
    )
    in_word = ~(is_whitespace | is_separator)
    is_continuation = np.append(False, in_word[1:] & in_word[:-1])
    is_start = ~is_whitespace & ~is_continuation
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(~is_whitespace[:-1] & ~is_continuation[1:]) + 1

    run_starts = np.flatnonzero(is_start | (is_continuation & is_run_start(symbols)))
    first_runs = np.flatnonzero(is_start[run_starts])
    run_symbols = symbols[run_starts]
    run_positions = np.arange(len(run_starts)) - np.repeat(
        first_runs, np.diff(first_runs, append=len(run_starts))
    )
    shape_hashes = np.add.reduceat(
        _mix_hash(run_positions << 8 | run_symbols), first_runs
    )

    class_bits = np.array(
        [
            {"x": 1, "X": 2, "9": 4, "@": 8, ".": 16}.get(chr(symbol), 32)
            for symbol in range(128)
        ]
    )
    class_masks = np.bitwise_or.reduceat(class_bits[run_symbols], first_runs)
    length_classes = np.searchsorted(
        _LENGTH_CLASSES, np.arange(_LENGTH_CLASSES[-1] + 1), side="right"
    )
    length_features = (
        length_classes.take(ends - starts, mode="clip") << 8 | class_masks
    ).astype(np.uint64)

    # Hash each word by its length, first four characters and last character. Setting bit 5 lowercases A-Z.
    word_hashes = (ends - starts).astype(np.uint64)
    for position in (starts, starts + 1, starts + 2, starts + 3, ends):
        word_hashes = word_hashes * GOLDEN_RATIO_64 + (
            codepoints[np.minimum(position, ends - 1)] | 32
        )

    line_lengths = np.diff(
        np.searchsorted(starts, np.flatnonzero(symbols == _LINE_END)), prepend=0
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return Tokens(
        starts,
        ends,
        np.stack([shape_hashes, length_features, word_hashes]),
        line_lengths[line_lengths > 0],
        offsets,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values.astype(np.uint64) * GOLDEN_RATIO_64
    return (mixed ^ mixed >> 32) * GOLDEN_RATIO_64


def _classify_character(character: str) -> int:
    if character.isalpha():
        return ord("X" if character.isupper() else "x")
    if character.isspace():
        return _LINE_END if character == "\n" else _SPACE
    if character.isdecimal():
        return ord("9")
    return ord(character) if "!" <= character <= "~" else _OTHER
