"""Extract features for candidate PII segments. A candidate is any run of up to 16 tokens within a line."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lockstep.llm.arrays import (
    generate_odd_multipliers,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)
from lockstep.llm.pii_patterns import LUHN_DOUBLES
from lockstep.llm.pii_tokens import (
    ATTACHED,
    FIRST_SYMBOL,
    LETTERS,
    MIXED,
    NEW_LINE,
    NUMBER,
    RANDOM,
    Tokens,
)

MAX_SEGMENT_TOKENS = 16
# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Thomas Daniel Paul Peter Mary Jane Jennifer Linda Elizabeth "
    "Susan Sarah Emily Emma Hans Klaus Jürgen Stefan Wolfgang Ursula Sabine Anna Jean Pierre Jacques Philippe "
    "François Marie Sophie Isabelle José Juan Carlos Antonio Manuel Javier Maria María Carmen Laura Lucía"
).split()

_MIN_FEATURE_BITS = 14
_GIVEN_NAME_HASHES = Tokens(pa.array([" ".join(GIVEN_NAMES)])).hashes[2:-2]
_MULTIPLIERS = generate_odd_multipliers(MAX_SEGMENT_TOKENS).astype(np.uint32)
# Maximum distance in tokens from a cue word to the segment it introduces, as in: "password": "
_CUE_TOKENS = 4
_CARD_DIGITS = (13, 19)
_ACCOUNT_CHARACTERS = (15, 34)
# The value of each character in the IBAN checksum; -1 marks a space and -2 an invalid character.
_IBAN_CHAR_VALUES = np.full(128, -2)
_IBAN_CHAR_VALUES[list(b" 0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = np.arange(-1, 36)
_POWERS_OF_TEN_MOD_97 = np.array([pow(10, exponent, 97) for exponent in range(96)])


def build_vocabulary(tokens: Tokens, min_count: int = 3) -> np.ndarray:
    """Return the hashes of words frequent enough to get their own weights. Rarer words train the unknown-word weights."""
    hashes, counts = np.unique(
        tokens.hashes[tokens.classes & LETTERS > 0], return_counts=True
    )
    return hashes[counts >= min_count]


class SegmentFeatures:
    """The feature lattice for `SegmentModel`. Segments never overlap the (starts, ends) code point ranges in `taken`."""

    def __init__(
        self, tokens: Tokens, vocabulary: np.ndarray, taken: tuple = ((), ())
    ) -> None:
        self.tokens = tokens
        self.longest = MAX_SEGMENT_TOKENS
        self._bits = max(_MIN_FEATURE_BITS, (len(vocabulary) + 2).bit_length())
        self.buckets = 1 << self._bits
        self.reach = self._reach(*taken)

        shapes = tokens.shapes
        classes = tokens.classes
        is_word = tokens.classes & LETTERS > 0
        has_gap = tokens.gaps != ATTACHED
        self._spaced = spaced_shapes = shapes * 2 + has_gap
        # ID 0 is reserved for non-word tokens and ID 1 for out-of-vocabulary words.
        word_ids = (
            pc.index_in(tokens.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
            + 2
        ) * is_word
        cue_indices = self._cues(is_word)
        cue_word_ids = np.append(word_ids, 0)[cue_indices]
        is_given_name = pc.is_in(tokens.hashes, pa.array(_GIVEN_NAME_HASHES)).to_numpy(
            zero_copy_only=False
        )
        name_flag_or_initial = np.where(
            is_word, is_given_name, tokens.codes[tokens.starts]
        )
        context_classes = np.minimum(classes, FIRST_SYMBOL) * 2 + has_gap

        def at_offset(offset: int, values: np.ndarray) -> np.ndarray:
            return np.roll(values, -offset)

        self.opening = [
            self._hashed(shapes),
            self._hashed(shapes, name_flag_or_initial),
            self._hashed(at_offset(-1, spaced_shapes), context_classes),
            self._hashed(classes, at_offset(1, spaced_shapes)),
            self._hashed(
                at_offset(-2, context_classes), at_offset(-1, context_classes), has_gap
            ),
            word_ids,
            at_offset(1, word_ids),
            cue_word_ids * at_offset(-1, is_word),
            cue_word_ids * ~at_offset(-1, is_word),
            np.append(cue_word_ids, 0)[cue_indices],
        ]
        self.inside = [self._hashed(classes, has_gap), word_ids]
        self.closing = [
            self._hashed(at_offset(-1, shapes), spaced_shapes),
            self._hashed(classes, at_offset(1, spaced_shapes)),
            self._hashed(at_offset(1, context_classes), at_offset(2, context_classes)),
            word_ids,
            at_offset(-1, word_ids),
        ]

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Compute segment-level features: shape, token classes, digit count, checksum status, word count and size."""
        tokens, lengths = self.tokens, ends - starts
        token_indices = concat_ranges(starts, lengths)
        offsets = counts_to_offsets(lengths)[:-1]
        classes = tokens.classes[token_indices]
        widths = tokens.ends[token_indices] - tokens.starts[token_indices]

        def sum_by_segment(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, offsets, dtype=np.uint32)

        spaced_shapes = self._spaced[token_indices]
        spaced_shapes[offsets] |= 1
        shape_hashes = sum_by_segment(
            spaced_shapes * _MULTIPLIERS[token_indices - np.repeat(starts, lengths)]
        )
        class_masks = np.bitwise_or.reduceat(classes, offsets)
        char_counts = sum_by_segment(widths)
        digit_counts = np.minimum(sum_by_segment(widths * (classes == NUMBER)), 30)

        # Checksum status: 0 = not applicable, 1/2 = Luhn failed/passed, 3/4 = IBAN mod-97 failed/passed.
        checksum_status = np.zeros(len(starts), np.uint32)
        is_card_candidate = _is_within_bounds(digit_counts, _CARD_DIGITS) & (
            class_masks % FIRST_SYMBOL == NUMBER
        )
        is_iban_candidate = _is_within_bounds(char_counts, _ACCOUNT_CHARACTERS) & (
            tokens.classes[starts] & (MIXED | RANDOM) > 0
        )
        for mask, validate, failure_code in (
            (is_card_candidate, _passes_luhn, 1),
            (is_iban_candidate, _passes_mod_97, 3),
        ):
            char_starts = tokens.starts[starts[mask]]
            counts = tokens.ends[ends[mask] - 1] - char_starts
            checksum_status[mask] = failure_code + validate(
                tokens.codes[concat_ranges(char_starts, counts)], counts
            )
        return [
            self._hashed(shape_hashes),
            self._hashed(class_masks),
            self._hashed(class_masks, digit_counts),
            checksum_status,
            self._hashed(
                sum_by_segment(classes & LETTERS > 0), sum_by_segment(spaced_shapes & 1)
            ),
            self._hashed(np.minimum(char_counts, 48) // 4, lengths),
        ]

    def _hashed(self, *features: np.ndarray) -> np.ndarray:
        hashes = np.uint32(0)
        for feature, multiplier in zip(features, _MULTIPLIERS):
            hashes = (
                hashes ^ hashes >> 15 ^ feature.astype(np.uint32, copy=False)
            ) * multiplier
        return hashes >> 32 - self._bits

    def _cues(self, is_word: np.ndarray) -> np.ndarray:
        """Return the index of each token's nearest preceding word on the same line within `_CUE_TOKENS` tokens, or -1."""
        positions = np.arange(len(is_word))
        is_line_start = self.tokens.gaps == NEW_LINE
        cue_indices = np.append(
            0, np.maximum.accumulate(positions * (is_word | is_line_start))[:-1]
        )
        return np.where(
            (positions - cue_indices <= _CUE_TOKENS) & ~is_line_start, cue_indices, -1
        )

    def _reach(
        self, excluded_starts: np.ndarray, excluded_ends: np.ndarray
    ) -> np.ndarray:
        tokens = self.tokens
        positions = np.arange(len(tokens.starts))
        is_excluded = np.zeros(len(tokens.starts), bool)
        first_tokens = np.searchsorted(tokens.ends, excluded_starts, "right")
        is_excluded[
            concat_ranges(
                first_tokens,
                np.searchsorted(tokens.starts, excluded_ends) - first_tokens,
            )
        ] = True
        is_excluded[tokens.borders] = True
        boundaries = np.where(
            is_excluded | (tokens.gaps == NEW_LINE), positions, len(positions)
        )
        next_boundaries = np.roll(np.minimum.accumulate(boundaries[::-1])[::-1], -1)
        return np.where(
            is_excluded, 0, np.minimum(next_boundaries - positions, MAX_SEGMENT_TOKENS)
        )


def _is_within_bounds(values: np.ndarray, bounds: tuple[int, int]) -> np.ndarray:
    return (bounds[0] <= values) & (values <= bounds[1])


def _passes_luhn(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Check the Luhn checksum of the digits in each consecutive run of `codes`, with run lengths given by `counts`."""
    is_digit = _is_within_bounds(codes, (ord("0"), ord("9")))
    run_ids = counts_to_run_ids(counts)[is_digit]
    digits = codes[is_digit] - ord("0")
    positions_from_end = np.cumsum(np.bincount(run_ids, minlength=len(counts)))[
        run_ids
    ] - np.arange(len(run_ids))
    return (
        np.bincount(
            run_ids,
            np.where(positions_from_end % 2, digits, np.take(LUHN_DOUBLES, digits)),
            len(counts),
        )
        % 10
        == 0
    )


def _passes_mod_97(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Check the IBAN checksum of each run of `codes`, which must start with two uppercase letters and two check digits.

    After mapping letters to 10-35 and moving the first six digits to the end, a valid IBAN equals 1 modulo 97.
    """
    values = _IBAN_CHAR_VALUES[np.minimum(codes, 127)]
    run_ids = counts_to_run_ids(counts)
    run_offsets = counts_to_offsets(counts)
    widths = np.digitize(values, [0, 10])
    digit_offsets = counts_to_offsets(widths)
    digit_counts = np.maximum(np.diff(digit_offsets[run_offsets]), 1)
    exponents = (
        digit_offsets[run_offsets[1:]][run_ids] - digit_offsets[1:] + 6
    ) % digit_counts[run_ids]
    sums = np.bincount(
        run_ids,
        np.maximum(values, 0) * _POWERS_OF_TEN_MOD_97[exponents % 96],
        len(counts),
    )
    has_valid_prefix = (
        widths[run_offsets[:-1, None] + np.arange(4)] == (2, 2, 1, 1)
    ).all(axis=1)
    return (
        has_valid_prefix
        & (np.bincount(run_ids, values < -1, len(counts)) == 0)
        & (sums % 97 == 1)
    )
