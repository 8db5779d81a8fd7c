"""Vectorized tokenization and token shape features for PII detection.

A token is a run of letters, digits and underscores, or any other single non-whitespace character.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    to_code_points,
    counts_to_offsets,
    concat_ranges,
    mix64,
)

# Gap types: what separates a token from the previous one.
ATTACHED, AFTER_SPACE, NEW_LINE = range(3)
# Token class bit flags. Each punctuation mark below gets its own higher bit; all other symbols share FIRST_SYMBOL.
NUMBER, LOWER_CASE, CAPITALS, CAPITALISED, MIXED, RANDOM, FIRST_SYMBOL = (
    1 << bit for bit in range(7)
)
LETTERS = LOWER_CASE | CAPITALS | CAPITALISED
_PUNCTUATION_MARKS = "@.-+(:[,/"
# Bit flags for the character classes within a token.
_DIGIT, _HEX_LETTER, _SMALL, _CAPITAL, _CASELESS, _UNDERSCORE = (
    1 << bit for bit in range(6)
)
# Pad both ends of each text with two tokens on separate lines so that no feature crosses a text boundary.
_TEXT_SEPARATOR = "\n\0\n\0\n"
# Length bin edges for token shapes: for numbers, alphabetic words and mixed tokens, respectively.
_LENGTH_BIN_EDGES = (range(1, 21), (1, 2, 3, 16), (1, 4, 5, 8, 15, 32, 33, 40, 41))
_LENGTH_BINS = np.array(
    [np.searchsorted(edges, np.arange(42), "right") for edges in _LENGTH_BIN_EDGES],
    np.uint16,
)
_MIN_RANDOM_LENGTH = 16


def _character_class(character: str) -> int:
    if character.isspace():
        return 0
    if character in "0123456789abcdef_":
        return (
            _DIGIT
            if character.isdigit()
            else _UNDERSCORE if character == "_" else _HEX_LETTER
        )
    if unicodedata.category(character)[0] in "LMN":
        return (
            _SMALL
            if character.islower()
            else _CAPITAL if character.isupper() else _CASELESS
        )
    return FIRST_SYMBOL << _PUNCTUATION_MARKS.find(character) + 1


class Tokens:
    """The tokens of a batch of texts, stored in flat arrays.

    Attributes:
        codes: Code points of the texts and their padding. `origins` holds the start offset of each text.
        starts, ends: Each token's offsets in `codes`.
        gaps, classes: Each token's gap type and token class, using the constants above.
        shapes: An ID encoding each token's class, character classes and length bin, or its ASCII code for a symbol.
        hashes: A hash of each lowercased token.
        borders: Indices of the padding tokens, which belong to no text.
    """

    def __init__(self, texts: pa.Array) -> None:
        padding = pa.scalar(_TEXT_SEPARATOR, texts.type)
        empty = pa.scalar("", texts.type)
        self.codes, offsets = to_code_points(
            pc.binary_join_element_wise(padding, texts, padding, empty)
        )
        self.origins = offsets[:-1] + len(_TEXT_SEPARATOR)
        char_classes, char_hashes = self._described_characters()

        is_word_char = (char_classes > 0) & (char_classes < FIRST_SYMBOL)
        is_continuation = is_word_char & np.roll(is_word_char, 1)
        self.starts = np.flatnonzero((char_classes > 0) & ~is_continuation)
        self.ends = (
            np.flatnonzero((char_classes > 0) & ~np.roll(is_continuation, -1)) + 1
        )
        self.gaps = (self.starts != np.roll(self.ends, 1)).astype(np.uint16)
        self.gaps[
            np.searchsorted(self.starts, np.flatnonzero(self.codes[:-1] == ord("\n")))
        ] = NEW_LINE
        self.borders = (
            np.searchsorted(self.starts, offsets)[:, None] + np.arange(-2, 2)
        ).ravel()[2:-2]
        self.hashes = _hash_segments(char_hashes, self.starts)
        self.classes, self.shapes = self._classified(char_classes)

    def texts_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given token."""
        return np.searchsorted(self.origins, self.starts[token_indices], "right") - 1

    def spelling(self, start: int, end: int) -> bytes:
        """Return the code points spanned by tokens [start, end) as bytes, for use as a comparison key."""
        return self.codes[self.starts[start] : self.ends[end - 1]].tobytes()

    def _described_characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's class and the hash of its lowercase form (0 for whitespace)."""
        codes = self.codes.astype(np.intp)
        classes = np.zeros(codes.max() + 1, np.uint16)
        classes[codes] = 1
        unique_codes = np.flatnonzero(classes)
        hashes = np.zeros(len(classes), np.uint64)
        classes[unique_codes] = [_character_class(chr(code)) for code in unique_codes]
        hashes[unique_codes] = mix64(
            np.array(
                [ord(chr(code).lower()[0]) + 1 for code in unique_codes], np.uint64
            )
        )
        return classes.take(codes), (hashes * (classes > 0)).take(codes)

    def _classified(self, char_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        flags = np.bitwise_or.reduceat(char_classes, self.starts)
        lengths = self.ends - self.starts
        is_symbol = flags >= FIRST_SYMBOL
        is_number = flags == _DIGIT
        is_mixed = (flags & (_DIGIT | _UNDERSCORE) > 0) & ~is_number
        cases = [
            is_symbol,
            is_number,
            is_mixed,
            flags == _CAPITAL,
            char_classes[self.starts] == _CAPITAL,
        ]
        classes = np.select(
            cases,
            [flags, *np.uint16([NUMBER, MIXED, CAPITALS, CAPITALISED])],
            np.uint16(LOWER_CASE),
        )

        # Unlike identifiers in source code, random strings switch often between digits, uppercase and lowercase.
        candidates = np.flatnonzero(is_mixed & (lengths >= _MIN_RANDOM_LENGTH))
        char_types = char_classes[
            concat_ranges(self.starts[candidates], lengths[candidates])
        ] & (_DIGIT | _CAPITAL)
        changes = counts_to_offsets(char_types != np.roll(char_types, 1))
        bounds = counts_to_offsets(lengths[candidates])
        classes[
            candidates[
                4 * (changes[bounds[1:]] - changes[bounds[:-1] + 1])
                >= lengths[candidates]
            ]
        ] = RANDOM

        length_bins = _LENGTH_BINS[
            np.where(is_number, 0, 1 + is_mixed),
            np.minimum(lengths, _LENGTH_BINS.shape[1] - 1),
        ]
        word_shapes = (
            length_bins.astype(np.uint32) * FIRST_SYMBOL + flags * is_mixed
        ) * FIRST_SYMBOL + classes
        return classes, np.where(
            is_symbol, np.minimum(self.codes[self.starts], 128), word_shapes
        )


def _hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each segment of `values`, from one start to the next."""
    powers = np.cumprod(np.full(len(values), GOLDEN_RATIO_64))
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -len(values), 1 << 64))
    return (
        np.add.reduceat(values * powers, starts)
        * powers[len(values) - 1 - starts]
        * inverse
    )
