"""Tokenize a batch of words into vocabulary pieces using suffix-array matching.

The words are concatenated and indexed. A binary search finds the suffix range of each piece, and these
occurrences form the edges of a lattice. The edges are sorted by position and relaxed from left to right.

Byte-pair encoding (BPE) scores are merge priorities, not probabilities, so the highest-scoring path is not
the tokenization a model was trained on. The correct path is the only one on which no two adjacent pieces
would merge across their boundary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). An
edge therefore relaxes its end position only if it is compatible with the edge that reached its start.
"""

from collections.abc import Mapping

import numpy as np

from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
)

_CACHE_BITS = 21


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by their first `depth` symbols using prefix doubling. Suffixes are zero-padded."""
    keys = symbols.astype(np.int64)
    bits = int(symbols.max()).bit_length()
    prefix_length = 1
    while prefix_length < depth:
        if 2 * bits > 63:
            unique_keys, keys = np.unique(keys, return_inverse=True)
            keys = keys + (unique_keys[0] > 0)
            bits = len(unique_keys).bit_length()
        next_keys = np.zeros_like(keys)
        next_keys[:-prefix_length] = keys[prefix_length:]
        keys = keys << bits | next_keys
        bits = 2 * bits
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def find_occurrence_ranges(
    symbols: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) range of suffixes that begin with each row of `patterns`.

    The binary search is vectorized across patterns, narrowing each range one symbol at a time.
    """
    padded = np.concatenate([symbols, np.zeros(patterns.shape[1], symbols.dtype)])
    starts = np.zeros(len(patterns), np.int64)
    ends = np.full(len(patterns), len(suffixes))
    for depth in range(patterns.shape[1]):
        active = np.flatnonzero((lengths > depth) & (starts < ends))
        # The range of a symbol runs from its lower bound to that of the next symbol.
        targets = np.concatenate([patterns[active, depth], patterns[active, depth] + 1])
        low = np.tile(starts[active], 2)
        high = np.tile(ends[active], 2)
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            is_below = padded[suffixes[mid] + depth] < targets[pending]
            low[pending[is_below]], high[pending[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
        starts[active], ends[active] = low.reshape(2, -1)
    return starts, ends


class PieceLattice:
    """A BPE vocabulary preprocessed for matching. A piece's ID is its index in `pieces`."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        histories = {piece: _trace_merges(piece, scores) for piece in scores}
        # Drop unreachable pieces, whose characters do not merge back into the piece itself.
        self.pieces = [
            piece for piece, history in histories.items() if history[-1][0] == piece
        ]
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self.lengths = np.array([len(piece) for piece in self.pieces], np.int32)
        self._spellings = (
            np.array(self.pieces).view(np.uint32).reshape(len(self.pieces), -1)
        )

        # For each piece and merge step, store the first part, the last part and the score of the next merge.
        self._heads, self._tails = np.zeros((2, *self._spellings.shape), np.int32)
        self._next_scores = np.full(self._spellings.shape, -np.inf, np.float32)
        merges = {}
        for piece_id, piece in enumerate(self.pieces):
            for step, (head, tail, score) in enumerate(histories[piece]):
                self._heads[piece_id, step], self._tails[piece_id, step] = (
                    piece_ids[head],
                    piece_ids[tail],
                )
                self._next_scores[piece_id, step] = score
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merges[
                        piece_ids[piece[:split]] * len(piece_ids)
                        + piece_ids[piece[split:]]
                    ] = scores[piece]
        self._merge_keys = np.array([*sorted(merges), len(piece_ids) ** 2])
        self._merge_scores = np.array(
            [merges.get(key, -np.inf) for key in self._merge_keys], np.float32
        )
        self._verdicts = None

    def __getstate__(self) -> dict:
        """Exclude the cache from the state shipped to tasks, as it is large and cheap to rebuild."""
        return {**self.__dict__, "_verdicts": None}

    def segment(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words given as code points and offsets, returning the pieces' start positions and IDs in order.

        Out-of-vocabulary characters get ID -1.
        """
        starts, piece_ids = self._edges(codes, offsets)
        ends = starts + self.lengths[piece_ids]

        # A position that no edge crosses lies on every path. The chunks between such positions are relaxed in parallel.
        crossing_deltas = np.bincount(
            starts + 1, minlength=len(codes) + 1
        ) - np.bincount(ends, minlength=len(codes) + 1)
        is_boundary = np.cumsum(crossing_deltas) == 0
        boundaries = np.flatnonzero(is_boundary)
        depths = np.arange(len(codes)) - np.repeat(boundaries[:-1], np.diff(boundaries))
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")
        depth_offsets = counts_to_offsets(np.bincount(depths, minlength=1))
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]

        incoming_ids = np.full(len(codes) + 1, -1, np.int32)
        incoming_ids[ends[: depth_offsets[1]]] = piece_ids[: depth_offsets[1]]
        for low, high in zip(depth_offsets[1:-1], depth_offsets[2:], strict=True):
            edges = low + np.flatnonzero(
                self._may_follow(incoming_ids[starts[low:high]], piece_ids[low:high])
            )
            incoming_ids[ends[edges]] = piece_ids[edges]

        step_sizes = np.append(self.lengths, 1)
        cursors = boundaries[1:]
        while len(cursors):
            cursors = cursors - step_sizes[incoming_ids[cursors]]
            cursors = cursors[~is_boundary[cursors]]
            is_boundary[cursors] = True
        path = np.flatnonzero(is_boundary)
        return path[:-1], incoming_ids[path[1:]]

    def _edges(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and ID of every occurrence of a piece within a word."""
        ranks = np.zeros(max(codes.max(), self._spellings.max()) + 1, np.int32)
        ranks[codes] = 1
        ranks *= np.cumsum(ranks, dtype=np.int32)
        # Zero terminates each word. It is also the rank of characters absent from the batch, whose pieces can be skipped.
        symbols = np.insert(ranks[codes], offsets[1:], 0)
        patterns = ranks[self._spellings]
        is_padding = np.arange(patterns.shape[1]) >= self.lengths[:, None]
        candidate_ids = np.flatnonzero(
            ((patterns > 0) | is_padding).all(axis=1)
        ).astype(np.int32)

        suffixes = build_suffix_array(symbols, patterns.shape[1])
        starts, ends = find_occurrence_ranges(
            symbols, suffixes, patterns[candidate_ids], self.lengths[candidate_ids]
        )
        positions = (
            suffixes - counts_to_run_ids(np.diff(offsets) + 1)[suffixes]
        ).astype(np.int32)
        return positions[concat_ranges(starts, ends - starts)], np.repeat(
            candidate_ids, ends - starts
        )

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize `_stay_apart` in a fixed-size cache whose entries are encoded as ``2 * pair_key + result``."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, -1)
        keys = left.astype(np.int64) * len(self.pieces) + right
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys = distinct(keys[misses])
            new_entries = 2 * new_keys + self._stay_apart(
                *np.divmod(new_keys, len(self.pieces))
            )
            self._verdicts[slots[misses]] = entries[misses] = new_entries[
                np.searchsorted(new_keys, keys[misses])
            ]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether both pieces of each adjacent pair are fully merged before a cross-boundary merge takes priority."""
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        heads = self._heads.ravel()
        tails = self._tails.ravel()
        next_scores = self._next_scores.ravel()
        left = left * self._heads.shape[1]
        right = right * self._heads.shape[1]
        while len(pairs):
            keys = tails[left].astype(np.int64) * len(self.pieces) + heads[right]
            merge_indices = np.searchsorted(self._merge_keys, keys)
            cross_scores = np.where(
                self._merge_keys[merge_indices] == keys,
                self._merge_scores[merge_indices],
                -np.inf,
            )
            left_scores = next_scores[left]
            right_scores = next_scores[right]
            # Ties go to the leftmost merge.
            merges_across = (cross_scores > left_scores) & (
                cross_scores >= right_scores
            )
            is_compatible[pairs[merges_across]] = False
            is_active = ~merges_across & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible


def _trace_merges(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[str, str, float]]:
    """Run BPE on a piece's characters and return (first part, last part, next merge score) for each step."""
    parts, history = list(piece), []
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        history.append((parts[0], parts[-1], best_score))
        if best_score == -np.inf:
            return history
        index = pair_scores.index(best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
