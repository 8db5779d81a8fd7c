"""Count code points, uppercase letters, symbols, words and distinct words in one pass over the text bytes.

A finite-state transducer scans UTF-8 without decoding it. For each state and byte, its output table specifies
which counters to increment and whether a word starts or ends. Words are inserted into a hash table as
byte spans, so they are never copied into strings.
"""

import string

import numpy as np
import pyarrow as pa

from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    concat_ranges,
    mix64,
    to_byte_buffer,
)
from lockstep.options import require

_BETWEEN_WORDS, _IN_WORD = 0, 1
# Bit flags used in the output table.
_COUNTER_FLAGS = {"n_code_points": 1, "n_capitals": 2, "n_symbols": 4}
_WORD_BOUNDARY_FLAG = 8
# This byte never occurs in valid UTF-8, so it is safe as an end-of-text sentinel.
_END_OF_TEXT = 0xFF
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Mask n keeps the first n bytes of an 8-byte block.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class ByteTransducer:
    """Transition and output tables for a set of ASCII `symbols`. Words are delimited by ASCII whitespace.

    Attributes:
        next_states: The next state for each byte. It is independent of the current state, so the whole scan
            can be vectorized.
        outputs: The output flags for each state and byte.
    """

    def __init__(self, symbols: str) -> None:
        require(symbols.isascii(), "symbols must be ASCII characters")
        self.next_states = np.full(256, _IN_WORD, np.uint16)
        self.next_states[[*string.whitespace.encode(), _END_OF_TEXT]] = _BETWEEN_WORDS

        self.outputs = np.full((2, 256), _COUNTER_FLAGS["n_code_points"], np.uint8)
        self.outputs[:, [*_CONTINUATION_BYTES, _END_OF_TEXT]] = 0
        self.outputs[:, list(string.ascii_uppercase.encode())] |= _COUNTER_FLAGS[
            "n_capitals"
        ]
        self.outputs[:, list(symbols.encode())] |= _COUNTER_FLAGS["n_symbols"]
        for state in (_BETWEEN_WORDS, _IN_WORD):
            self.outputs[state, self.next_states != state] |= _WORD_BOUNDARY_FLAG

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return ``n_code_points``, ``n_capitals``, ``n_symbols``, ``n_words`` and ``n_distinct_words`` per text."""
        data, offsets = to_byte_buffer(texts)
        data, offsets = np.insert(data, offsets[1:], _END_OF_TEXT), offsets + np.arange(
            len(offsets)
        )
        states = np.roll(self.next_states.take(data), 1)
        flags = self.outputs.take(states * 256 + data)

        counts = {
            name: np.add.reduceat(flags & bit > 0, offsets[:-1], dtype=int)
            for name, bit in _COUNTER_FLAGS.items()
        }
        starts, ends = np.flatnonzero(flags & _WORD_BOUNDARY_FLAG > 0).reshape(-1, 2).T
        word_counts = np.diff(np.searchsorted(starts, offsets))
        return counts | {
            "n_words": word_counts,
            "n_distinct_words": SpanTable(data, starts, ends).distinct(word_counts),
        }


class SpanTable:
    """Non-empty spans of a byte buffer, read in 8-byte blocks for hashing and comparison."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        self._lengths = ends - starts
        self._sizes = (self._lengths + 7) >> 3
        self._firsts = counts_to_offsets(self._sizes)[:-1]
        block_indices = concat_ranges(np.zeros_like(starts), self._sizes)
        sliding_blocks = np.ndarray(
            len(data), "<u8", np.append(data, np.zeros(7, np.uint8)), strides=1
        )
        self._blocks = sliding_blocks[
            np.repeat(starts, self._sizes) + 8 * block_indices
        ]
        self._blocks[self._firsts + self._sizes - 1] &= _BYTE_PREFIX_MASKS[
            ((self._lengths - 1) & 7) + 1
        ]
        self.hashes = np.add.reduceat(
            mix64(self._blocks + block_indices.view(np.uint64) * GOLDEN_RATIO_64),
            self._firsts,
        )

    def distinct(self, counts: np.ndarray) -> np.ndarray:
        """Count the distinct spans in each consecutive group. Counts are exact even with hash collisions.

        Each group has its own region of an open-addressing hash table, with a load factor below 0.5. In each
        round of linear probing, every pending span checks one slot. It claims the slot if it is free, and
        advances to the next unless the occupant has the same bytes.
        """
        region_offsets = counts_to_offsets(2 * counts + 1)
        hash_table = np.full(region_offsets[-1], -1)
        region_starts = np.repeat(region_offsets[:-1], counts)
        region_sizes = np.repeat(2 * counts + 1, counts)
        pending = np.arange(len(self.hashes))
        probes = (self.hashes >> np.uint64(32)).view(np.int64)
        while len(pending):
            slots = region_starts[pending] + probes % region_sizes[pending]
            is_free = hash_table[slots] < 0
            hash_table[slots[is_free]] = pending[is_free]
            is_collision = self._differ(pending, hash_table[slots])
            pending = pending[is_collision]
            probes = probes[is_collision] + 1
        return np.add.reduceat(hash_table >= 0, region_offsets[:-1], dtype=np.int64)

    def _differ(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        is_different = self._lengths[left_ids] != self._lengths[right_ids]
        candidates = np.flatnonzero(~is_different & (left_ids != right_ids))
        block_counts = self._sizes[left_ids[candidates]]
        left_blocks, right_blocks = (
            self._blocks[concat_ranges(self._firsts[ids[candidates]], block_counts)]
            for ids in (left_ids, right_ids)
        )
        is_different[
            np.repeat(candidates, block_counts)[left_blocks != right_blocks]
        ] = True
        return is_different
