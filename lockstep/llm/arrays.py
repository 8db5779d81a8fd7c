"""Flat NumPy representations of words and letters, and hashing utilities shared by the operators."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudo-random odd multipliers, each of which defines a permutation of the 64-bit values."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    ) | np.uint64(1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` values by repeatedly doubling the window."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_size += step
    return hashes


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array's bytes, and the value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow strings to a flat array of code points and per-text offsets."""
    utf32_bytes = to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), counts_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lowercased letter code points and per-text offsets.

    Each run of non-letters collapses to a zero, and each text starts and ends with a zero.
    """
    code_points, offsets = to_code_points(texts)
    lowercase_lookup = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lowercase_lookup[code_points] = 1
    distinct_codes = np.flatnonzero(lowercase_lookup)
    lowercase_lookup[distinct_codes] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, distinct_codes)
    ]

    padded = np.insert(lowercase_lookup[code_points], np.repeat(offsets, 2)[1:-1], 0)
    starts = offsets[:-1] + 2 * np.arange(len(texts))
    keep_mask = padded != 0
    keep_mask[1:] |= padded[:-1] != 0
    keep_mask[starts] = True
    return padded[keep_mask], counts_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words for a batch of texts. Words are delimited by ASCII whitespace.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        counts: The number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        word_offsets = counts_to_offsets(is_word)[
            counts_to_offsets(tokens.value_lengths().to_numpy())
        ]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), np.diff(word_offsets)
        )

    @property
    def offsets(self) -> np.ndarray:
        """The starting word offset of each text, followed by the end offset of the last text."""
        return counts_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )[self.ids]

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each window of `window_size` words within a single text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return counts_to_run_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any [start, end) range."""
        size = len(self.ids) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )[:-1]
            > 0
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])
