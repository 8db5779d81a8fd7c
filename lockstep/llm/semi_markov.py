"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over all segments of bounded length.

A labelling is a set of non-overlapping typed segments; all other tokens are outside and score 0. A segment's
score is the sum of the feature weights for its first token, each of its tokens, its last token and the segment
as a whole. A transition weight is added wherever one segment directly follows another.

Segment-level features are the most expensive. Decoding therefore first computes an upper bound on each score
using their maximum weights, and extracts them only for the segments that this bound does not prune.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np

from lockstep.llm.arrays import distinct, counts_to_run_ids, concat_ranges

_BLOCK_TOKENS = 1 << 13
_SEQUENCE_TOKENS, _BATCH_SEQUENCES = 32, 24
_LEARNING_RATE = 0.5
# Initial score for every segment. It is low because nearly all candidates are negatives.
_PRIOR_SCORE = -10
# Target margins of a gold segment over incorrect ones: with token-level weights only, and with all weights.
_TOKENS_MARGIN, _MARGIN = 4, 1.5
# Target margin over leaving its tokens unlabelled, since a false negative leaks personal data.
_MISS_MARGIN = 1.5
# Capping the segment-level weights keeps the upper bound tight.
_MAX_SEGMENT_WEIGHT = 1.5
# Fitted weights are quantized to this step, so their sums are exact and independent of summation order.
_WEIGHT_STEP = 1 / 256
# Scores are clipped to this value per token, so sums over a training sequence cannot overflow.
_MAX_TOKEN_SCORE = 12


class Lattice(Protocol):
    """Tokens and their features. Each feature list holds one array per template, with feature ids below `buckets`.

    Attributes:
        reach: Maximum length of a segment starting at each token, from 0 to `longest`.
        opening, inside, closing: Each token's features as the first token, any token and the last token of a segment.
    """

    buckets: int
    longest: int
    reach: np.ndarray
    opening: list[np.ndarray]
    inside: list[np.ndarray]
    closing: list[np.ndarray]

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Return the segment-level features of the given segments."""


class Segment(NamedTuple):
    """The token span from `start` (inclusive) to `end` (exclusive), with a type and its score for that type."""

    start: int
    end: int
    kind: int
    score: float


@dataclass(frozen=True)
class TrainingBatch:
    """All candidate segments in a batch of consecutive token sequences.

    Attributes:
        sequences, places: Each segment's zero-based sequence index, and its start offset within that sequence.
        starts, ends: Each segment's token range in the lattice.
    """

    sequences: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between(
        cls, boundaries: np.ndarray, max_lengths: np.ndarray
    ) -> "TrainingBatch":
        """Build a batch from the sequences between consecutive boundaries."""
        tokens = np.arange(boundaries[0], boundaries[-1])
        sequence_ids = counts_to_run_ids(np.diff(boundaries))
        counts = np.minimum(max_lengths[tokens], boundaries[sequence_ids + 1] - tokens)
        starts = np.repeat(tokens, counts)
        sequence_ids = np.repeat(sequence_ids, counts)
        return cls(
            sequence_ids,
            starts - boundaries[sequence_ids],
            starts,
            concat_ranges(tokens + 1, counts),
        )


@dataclass
class SegmentModel:
    """CRF weights: a (template, bucket, type) array for each of a lattice's four feature lists, plus transitions."""

    opening: np.ndarray
    inside: np.ndarray
    closing: np.ndarray
    whole: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, lattice: Lattice, n_kinds: int) -> "SegmentModel":
        """Create a zero-initialized model sized for the lattice's features."""
        feature_lists = (
            lattice.opening,
            lattice.inside,
            lattice.closing,
            lattice.whole(*np.zeros((2, 0), int)),
        )
        weights = (
            np.zeros((len(features), lattice.buckets, n_kinds), np.float32)
            for features in feature_lists
        )
        return cls(*weights, np.zeros((n_kinds, n_kinds)))

    def scores(
        self, lattice: Lattice, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Score each segment for each type. The cost grows with the token range that the segments span."""
        offset = starts.min(initial=len(lattice.reach))
        opening, inside, closing = self._token_scores(
            lattice, slice(offset, ends.max(initial=offset))
        )
        prefix_sums = np.cumsum(inside, axis=0, dtype=np.float64)
        token_scores = (opening + inside - prefix_sums)[starts - offset] + (
            prefix_sums + closing
        )[ends - 1 - offset]
        return token_scores + _sum_feature_weights(
            self.whole, lattice.whole(starts, ends)
        )

    def contenders(self, lattice: Lattice) -> Iterator[Segment]:
        """Yield typed candidate segments, pruning those that cannot appear in an optimal labelling."""
        # Removing a segment from a labelling loses its score, and at most the best transitions to and from its type.
        thresholds = -self.transitions.max(axis=0, initial=0) - self.transitions.max(
            axis=1, initial=0
        )
        token_thresholds = (thresholds - self.whole.max(axis=1).sum(axis=0)).astype(
            np.float32
        )
        for offset in range(0, len(lattice.reach), _BLOCK_TOKENS):
            starts, ends = self._above(lattice, offset, token_thresholds)
            scores = self.scores(lattice, starts, ends)
            rows, kinds = np.nonzero(scores > thresholds)
            yield from map(
                Segment,
                *(
                    arr.tolist()
                    for arr in (starts[rows], ends[rows], kinds, scores[rows, kinds])
                )
            )

    def best_labelling(self, candidates: Sequence[Segment]) -> list[Segment]:
        """Return the highest-scoring labelling of the candidates (Viterbi), preferring fewer segments on a tie.

        Remaining ties are broken from the last segment backwards, by lowest end, then type, then start.
        """
        # A path is a (score, negated segment count) key and a backpointer chain. Sweep ends and starts, ends first.
        candidates = sorted(
            candidates, key=lambda segment: (segment.kind, segment.start)
        )
        events = [
            (segment[side], not side, index)
            for index, segment in enumerate(candidates)
            for side in (0, 1)
        ]
        best = ((0.0, 0), None)
        open_paths = {}
        path_key = itemgetter(0)
        for _, position_events in groupby(sorted(events), key=itemgetter(0)):
            best_by_kind = {}
            for _, is_start, index in position_events:
                segment = candidates[index]
                if is_start:
                    adjacent = [
                        (
                            (total + self.transitions[kind, segment.kind], neg_count),
                            path,
                        )
                        for kind, ((total, neg_count), path) in best_by_kind.items()
                    ]
                    (total, neg_count), path = max([best, *adjacent], key=path_key)
                    open_paths[index] = (total + segment.score, neg_count - 1), (
                        segment,
                        path,
                    )
                else:
                    finished = open_paths.pop(index)
                    best_by_kind[segment.kind] = max(
                        best_by_kind.get(segment.kind, finished), finished, key=path_key
                    )
            best = max([best, *best_by_kind.values()], key=path_key)

        segments, path = [], best[1]
        while path:
            segment, path = path
            segments.append(segment)
        return segments[::-1]

    def marginals(
        self, batch: TrainingBatch, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each segment's probability per type and the expected transition counts."""
        lengths = batch.ends - batch.starts
        n_kinds = len(self.transitions)
        n_sequences = batch.sequences.max() + 1
        n_tokens = (batch.places + lengths).max()
        max_length = lengths.max()
        potentials = np.zeros((n_tokens, max_length, n_sequences, n_kinds))
        segment_potentials = np.exp(
            np.minimum(scores, _MAX_TOKEN_SCORE * lengths[:, None])
        )
        potentials[batch.places, lengths - 1, batch.sequences] = segment_potentials
        # State 0 is outside any segment, and state k + 1 is the end of a segment of type k.
        exp_transitions = np.exp(np.vstack([np.zeros(n_kinds), self.transitions]))

        forward = np.zeros((n_tokens + max_length + 1, n_sequences, n_kinds + 1))
        forward[0, :, 0] = 1
        for token in range(n_tokens):
            forward[token + 1, :, 0] = forward[token].sum(axis=1)
            forward[token + 1 : token + 1 + max_length, :, 1:] += (
                forward[token] @ exp_transitions * potentials[token]
            )
        backward = np.ones_like(forward)
        suffix_sums = np.zeros((n_tokens, n_sequences, n_kinds))
        for token in reversed(range(n_tokens)):
            suffix_sums[token] = (
                potentials[token] * backward[token + 1 : token + 1 + max_length, :, 1:]
            ).sum(axis=0)
            backward[token] = (
                backward[token + 1, :, :1] + suffix_sums[token] @ exp_transitions.T
            )

        forward /= backward[0, :, :1]
        incoming = (forward @ exp_transitions)[batch.places, batch.sequences]
        segment_probs = (
            incoming
            * segment_potentials
            * backward[batch.places + lengths, batch.sequences, 1:]
        )
        return (
            segment_probs,
            np.einsum("tsj,tsk->jk", forward[:n_tokens, :, 1:], suffix_sums)
            * exp_transitions[1:],
        )

    def fit(
        self,
        lattice: Lattice,
        gold_segments: Sequence[tuple[int, int, int]],
        epochs: int,
    ) -> None:
        """Maximize the likelihood of the gold (start, end, type) segments, with one AdaGrad step per batch.

        Tokens are split into short sequences, never inside a gold segment; features still span the boundaries.
        An extra warm-up epoch fits only the token-level weights, so that they reject ordinary text on their own.
        """
        n_tokens = len(lattice.reach)
        gold_ends = np.zeros(n_tokens, int)
        gold_kinds = np.full(n_tokens + 1, -1)
        boundaries = np.arange(n_tokens + 1)
        for start, end, kind in gold_segments:
            gold_ends[start], gold_kinds[start], boundaries[start + 1 : end] = (
                end,
                kind,
                end,
            )
        boundaries = distinct(np.append(boundaries[::_SEQUENCE_TOKENS], n_tokens))
        rng = np.random.default_rng(0)
        batch_offsets = np.arange(0, len(boundaries) - 1, _BATCH_SEQUENCES)

        self.opening[0] = _PRIOR_SCORE
        for optimizer in [
            _AdaGradOptimizer(self, _TOKENS_MARGIN, False),
            *[_AdaGradOptimizer(self, _MARGIN, True)] * epochs,
        ]:
            for offset in rng.permutation(batch_offsets):
                batch = TrainingBatch.between(
                    boundaries[offset : offset + _BATCH_SEQUENCES + 1], lattice.reach
                )
                if len(batch.starts):
                    optimizer.step(
                        lattice,
                        batch,
                        np.flatnonzero(gold_ends[batch.starts] == batch.ends),
                        gold_kinds,
                    )
        for weights in (
            self.opening,
            self.inside,
            self.closing,
            self.whole,
            self.transitions,
        ):
            weights[:] = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP

    def _token_scores(self, lattice: Lattice, tokens: slice) -> list[np.ndarray]:
        groups = (
            (self.opening, lattice.opening),
            (self.inside, lattice.inside),
            (self.closing, lattice.closing),
        )
        return [
            _sum_feature_weights(weights, [ids[tokens] for ids in features])
            for weights, features in groups
        ]

    def _above(
        self, lattice: Lattice, offset: int, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments starting in a block whose token-level score exceeds at least one type's threshold."""
        max_lengths = lattice.reach[offset : offset + _BLOCK_TOKENS]
        opening, inside, closing = self._token_scores(
            lattice, slice(offset, offset + len(max_lengths) + lattice.longest)
        )
        # Find the best score over all lengths from each token, doubling the window size on each iteration.
        best = inside + closing
        sums = inside.copy()
        window = 1
        while window < lattice.longest:
            np.maximum(
                best[:-window], sums[:-window] + best[window:], out=best[:-window]
            )
            sums[:-window] += sums[window:]
            window *= 2
        starts = distinct(
            np.flatnonzero((opening + best)[: len(max_lengths)] > thresholds)
            // len(thresholds)
        )

        last_tokens = np.minimum(
            starts[:, None] + np.arange(lattice.longest), len(inside) - 1
        )
        scores = (
            opening[starts, None]
            + np.cumsum(inside[last_tokens], axis=1)
            + closing[last_tokens]
        )
        rows, cols = np.nonzero(
            (scores > thresholds).any(axis=2)
            & (np.arange(lattice.longest) < max_lengths[starts, None])
        )
        return offset + starts[rows], offset + starts[rows] + cols + 1


def _sum_feature_weights(
    weights: np.ndarray, features: Sequence[np.ndarray]
) -> np.ndarray:
    total = weights[0].take(features[0], axis=0)
    for table, ids in zip(weights[1:], features[1:], strict=True):
        total += table.take(ids, axis=0)
    return total


class _AdaGradOptimizer:
    """AdaGrad optimizer with a softmax-margin loss: `margin` is added to the score of every incorrect segment."""

    def __init__(
        self, model: SegmentModel, margin: float, fit_segment_weights: bool
    ) -> None:
        self.model = model
        self.margin = margin
        self.learns_wholes = fit_segment_weights
        self.squares = {
            name: np.full_like(weights, 0.5) for name, weights in vars(model).items()
        }

    def step(
        self,
        lattice: Lattice,
        batch: TrainingBatch,
        gold: np.ndarray,
        kinds: np.ndarray,
    ) -> None:
        """Run one update. `gold` indexes the batch's gold segments, and `kinds` maps their start tokens to types."""
        scores = self.model.scores(lattice, batch.starts, batch.ends) + self.margin
        scores[gold, kinds[batch.starts[gold]]] -= (
            self.margin + _MISS_MARGIN * self.learns_wholes
        )
        grads, transition_grads = self.model.marginals(batch, scores)
        grads[gold, kinds[batch.starts[gold]]] -= 1
        predecessors = gold[:-1][
            (batch.ends[gold[:-1]] == batch.starts[gold[1:]])
            & (batch.places[gold[1:]] > 0)
        ]
        np.subtract.at(
            transition_grads,
            (kinds[batch.starts[predecessors]], kinds[batch.ends[predecessors]]),
            1,
        )
        self.squares["transitions"] += transition_grads**2
        self.model.transitions -= (
            _LEARNING_RATE * transition_grads / np.sqrt(self.squares["transitions"])
        )

        has_gradient = np.abs(grads).sum(axis=1) > 1e-4
        starts = batch.starts[has_gradient]
        ends = batch.ends[has_gradient]
        grads = grads[has_gradient]
        tokens = concat_ranges(starts, ends - starts)
        token_grads = np.repeat(grads, ends - starts, axis=0)
        self._descend("opening", [ids[starts] for ids in lattice.opening], grads)
        # Cap the inside weights at 0, or a long enough run of a positively weighted token would become a segment.
        self._descend("inside", [ids[tokens] for ids in lattice.inside], token_grads, 0)
        self._descend("closing", [ids[ends - 1] for ids in lattice.closing], grads)
        if self.learns_wholes:
            self._descend(
                "whole", lattice.whole(starts, ends), grads, _MAX_SEGMENT_WEIGHT
            )

    def _descend(
        self,
        name: str,
        features: list[np.ndarray],
        grads: np.ndarray,
        max_weight: float = np.inf,
    ) -> None:
        n_templates, n_buckets, n_kinds = self.squares[name].shape
        rows, inverse = np.unique(
            np.array(features) + n_buckets * np.arange(n_templates)[:, None],
            return_inverse=True,
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse.ravel(), np.tile(column, n_templates))
                for column in grads.T
            ]
        )
        weights = getattr(self.model, name).reshape(-1, n_kinds)
        sum_squares = self.squares[name].reshape(-1, n_kinds)
        sum_squares[rows] += gradient**2
        weights[rows] = np.minimum(
            weights[rows] - _LEARNING_RATE * gradient / np.sqrt(sum_squares[rows]),
            max_weight,
        )
