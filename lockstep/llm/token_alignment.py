"""Align two tokenizers on the same texts, to transfer labels or logits from one model's tokens to another's.

Two tokens are linked if their byte ranges overlap, and a group is a connected component of the links. Every token
points to the rightmost token it overlaps on the other side. A pointer chain ends at a token boundary shared by
both sides, so pointer jumping labels every token with its group in a few vectorized steps.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.llm.arrays import (
    Words,
    to_binary_array,
    counts_to_offsets,
    counts_to_run_ids,
    to_byte_buffer,
)
from lockstep.llm.frames import (
    SLICE_BYTES,
    set_aside,
    slice_by_size,
    with_computed_columns,
)
from lockstep.llm.vocabularies import Vocabulary, split_space_prefixed_words
from lockstep.operators.skew import lookup
from lockstep.options import require
from lockstep.sources.workspace import staged

ALIGNMENT_COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "n_links": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_groups": "array<int>",
    "b_groups": "array<int>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, uses: int>>",
}

# Encode in large batches to deduplicate more words; align in small ones so the arrays fit in the CPU cache.
_ENCODED_BYTES = 5 * SLICE_BYTES
_ALIGNED_WORDS = 1 << 14
_PAIR = ["a_id", "b_id"]
# Separator after an id in serialized groups: within a side, after a group's first side, after a group, and at the end.
_WITHIN_SIDE, _AFTER_SIDE, _AFTER_GROUP, _AT_END = range(4)
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
    memory_bytes: int = 32 << 20,
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and add the requested `columns`.

    - ``n_a``, ``n_b``, ``n_groups``, ``n_links``: the counts of tokens, groups and overlapping pairs.
    - ``a_ids``, ``b_ids``: the token ids. ``a_groups``, ``b_groups``: each token's zero-based group index.
    - ``groups``: the token ids by group, serialized as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the distinct linked id pairs, sorted, each with its occurrence count in this text as ``uses``.

    Special-token strings are treated as plain text. A text has no tokens if it is null or empty, or does not
    round-trip byte for byte through both tokenizers. Every row, including duplicates, is aligned independently
    without a shuffle. New columns overwrite any of the same name, others are preserved, and empty input stays empty.

    Each task caches `memory_bytes` of encoded words across batches, which does not affect the result.
    """
    require(
        set(columns) <= set(ALIGNMENT_COLUMNS),
        f"columns must be among {list(ALIGNMENT_COLUMNS)}",
    )
    schema = ", ".join(f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns)
    return with_computed_columns(
        docs, _Aligner(a, b, columns, memory_bytes), schema, slice_size=_ENCODED_BYTES
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the translation table: each linked (a_id, b_id), its document frequency as ``documents``, and ``is_best``.

    A pair is best if it has the highest document frequency for its a_id, including ties. The table size is
    bounded by the product of the vocabulary sizes, and each window partition by the size of the second.
    """
    counts = (
        aligned.selectExpr("inline(links)")
        .groupBy(*_PAIR)
        .agg(*aliased_exprs(documents="count(*)"))
    )
    return counts.withColumns(
        named_exprs(is_best="documents = max(documents) OVER (PARTITION BY a_id)")
    )


def score_links(aligned: DataFrame, broadcast_pairs: int = 1_000_000) -> DataFrame:
    """Score each row's ``links`` by their frequency across all rows, counting every occurrence of a link.

    ``n_best`` is the number of links that `count_links` marks as best, and ``count_sum`` sums ``documents`` over
    all the row's links. Both are 0 without links, and duplicate rows count as separate documents. The input is
    materialized first, so select only the columns that are needed.

    At most `broadcast_pairs` pairs are broadcast. If there are more, the most frequent are broadcast, and
    only the links of the remaining pairs are shuffled.
    """
    rows, restore = set_aside(aligned, "links")
    rows = staged(rows.withColumn("row_key", F.monotonically_increasing_id()))
    counts = staged(count_links(rows))
    links = rows.selectExpr("row_key", "inline(links)")
    if counts.count() <= broadcast_pairs:
        joined = links.join(F.broadcast(counts), _PAIR)
    else:
        top_pairs = F.broadcast(
            staged(counts.orderBy(F.desc("documents"), *_PAIR).limit(broadcast_pairs))
        )
        joined = links.join(top_pairs, _PAIR).unionByName(
            lookup(links.join(top_pairs, _PAIR, "anti"), counts, _PAIR)
        )
    scores = joined.groupBy("row_key").agg(
        *aliased_exprs(
            n_best="sum(if(is_best, uses, 0))", count_sum="sum(uses * documents)"
        )
    )
    return restore(
        rows.join(scores, "row_key", "left"),
        n_best="nvl(n_best, 0)",
        count_sum="nvl(count_sum, 0)",
    )


def find_terminal_nodes(successors: np.ndarray) -> np.ndarray:
    """Return the self-referencing node that ends each successor chain. Pointer jumping halves each chain per round."""
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    return successors


class _Side:
    """One tokenizer's flattened output for a batch of texts: token `ids`, byte `lengths` and per-text `offsets`."""

    def __init__(self, vocabulary: Vocabulary, encoded: pa.Array, words: Words) -> None:
        tokens = encoded.take(words.ids)
        self.ids = tokens.values.to_numpy()
        self.offsets = tokens.offsets.to_numpy()[words.offsets]
        self.lengths = vocabulary.lengths[self.ids]
        self.vocabulary_size = len(vocabulary.lengths)

    def pointers(self, other: "_Side") -> np.ndarray:
        """Return, for each token, the index of the token in `other` that contains its last byte."""
        return np.repeat(np.arange(len(other.ids), dtype=np.int32), other.lengths)[
            np.cumsum(self.lengths) - 1
        ]

    def by_text(self, values: np.ndarray) -> pa.Array:
        """Group per-token values into one list per text."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), values.astype(np.int32)
        )


class _Alignment:
    """Token groups and links for a batch of texts. Each of `ALIGNMENT_COLUMNS` has a method of the same name."""

    def __init__(self, a: _Side, b: _Side, id_strings: pa.Array) -> None:
        self.a, self.b, self.numerals = a, b, id_strings
        self.a_to_b = a.pointers(b)
        self.b_to_a = b.pointers(a)
        # Tokens that end on the same byte point to each other. Break the cycle by making the `a` token terminal.
        a_indices = np.arange(len(a.ids), dtype=np.int32)
        self.is_terminal = self.b_to_a[self.a_to_b] == a_indices
        successors = np.concatenate(
            [
                np.where(self.is_terminal, a_indices, self.a_to_b + len(a_indices)),
                self.b_to_a,
            ]
        )
        groups_before = counts_to_offsets(self.is_terminal)
        self.a_labels, self.b_labels = np.split(
            groups_before[find_terminal_nodes(successors)], [len(a_indices)]
        )
        self.group_offsets = groups_before[a.offsets]

    def n_a(self) -> np.ndarray:
        return np.diff(self.a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self.b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self.group_offsets)

    def n_links(self) -> np.ndarray:
        return self.n_a() + self.n_b() - self.n_groups()

    def a_ids(self) -> pa.Array:
        return self.a.by_text(self.a.ids)

    def b_ids(self) -> pa.Array:
        return self.b.by_text(self.b.ids)

    def a_groups(self) -> pa.Array:
        return self.a.by_text(
            self.a_labels - np.repeat(self.group_offsets[:-1], self.n_a())
        )

    def b_groups(self) -> pa.Array:
        return self.b.by_text(
            self.b_labels - np.repeat(self.group_offsets[:-1], self.n_b())
        )

    def groups(self) -> pa.Array:
        a = self.a
        b = self.b
        a_group_ends = np.flatnonzero(self.is_terminal)
        b_group_ends = self.a_to_b[a_group_ends]
        a_separators = np.where(self.is_terminal, _AFTER_SIDE, _WITHIN_SIDE)
        b_separators = np.full(len(b.ids), _WITHIN_SIDE)
        b_separators[b_group_ends] = _AFTER_GROUP
        b_separators[b.offsets[1:][self.n_b() > 0] - 1] = _AT_END

        n_ids = len(self.numerals) // len(_SEPARATORS)
        indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        indices[
            np.arange(len(a.ids)) + np.append(0, b_group_ends + 1)[self.a_labels]
        ] = (a_separators * n_ids + a.ids)
        indices[np.arange(len(b.ids)) + (a_group_ends + 1)[self.b_labels]] = (
            b_separators * n_ids + b.ids
        )
        data, offsets = to_byte_buffer(self.numerals.take(indices))
        return to_binary_array(data, offsets[a.offsets + b.offsets]).view(
            pa.large_string()
        )

    def links(self) -> pa.Array:
        # When two tokens overlap, the one that ends first points to the other, so the pointers cover every link.
        a, b = self.a, self.b
        a_keys = (
            counts_to_run_ids(self.n_a()) * a.vocabulary_size + a.ids
        ) * b.vocabulary_size
        keys = np.concatenate(
            [
                (a_keys + b.ids[self.a_to_b])[~self.is_terminal],
                a_keys[self.b_to_a] + b.ids,
            ]
        )
        keys, counts = np.unique(keys, return_counts=True)
        text_indices, pair_keys = np.divmod(keys, a.vocabulary_size * b.vocabulary_size)
        fields = [
            values.astype(np.int32)
            for values in (*np.divmod(pair_keys, b.vocabulary_size), counts)
        ]
        offsets = np.searchsorted(text_indices, np.arange(len(a.offsets))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, [*_PAIR, "uses"])
        )


class _Aligner:
    """Aligns the batches of one task, keeping a size-limited cache of encoded words."""

    def __init__(
        self, a: Vocabulary, b: Vocabulary, columns: Sequence[str], memory_bytes: int
    ) -> None:
        self.a = a
        self.b = b
        self.columns = columns
        self.memory_bytes = memory_bytes
        self.known: pa.RecordBatch | None = None

    def __call__(self, texts: pa.Array) -> pa.RecordBatch:
        words = split_space_prefixed_words(texts)
        encoded = self._recalled(words.vocabulary)
        is_lossy = encoded["is_misspelt"].to_numpy(zero_copy_only=False)
        has_tokens = (words.sums(is_lossy[words.ids]) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        words = Words(
            words.vocabulary,
            words.ids[np.repeat(has_tokens, words.counts)],
            words.counts * has_tokens,
        )
        results, offsets = [], words.offsets
        for rows in slice_by_size(words.counts, _ALIGNED_WORDS):
            chunk = Words(
                words.vocabulary,
                words.ids[offsets[rows.start] : offsets[rows.stop]],
                words.counts[rows],
            )
            alignment = _Alignment(
                _Side(self.a, encoded["a"], chunk),
                _Side(self.b, encoded["b"], chunk),
                self._numerals,
            )
            results.append(
                pa.record_batch(
                    {name: getattr(alignment, name)() for name in self.columns}
                )
            )
        return pa.concat_batches(results)

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, with one entry per trailing separator."""
        id_strings = pa.array(
            np.arange(max(len(self.a.lengths), len(self.b.lengths)))
        ).cast(pa.string())
        suffixed = [
            pc.binary_join_element_wise(id_strings, separator, "")
            for separator in _SEPARATORS
        ]
        return pa.concat_arrays(suffixed).cast(pa.large_binary())

    def _recalled(self, words: pa.Array) -> pa.RecordBatch:
        """Encode distinct words using the cache. A full cache resets to these words, which include the common ones."""
        cache = self._encoded(words) if self.known is None else self.known
        # Build the hash table on the batch's words, which are the smaller side.
        hits = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        if (is_miss := cache_indices < 0).any():
            cache_indices[is_miss] = len(cache) + np.arange(is_miss.sum())
            cache = pa.concat_batches([cache, self._encoded(words.filter(is_miss))])
        encoded = cache.take(cache_indices)
        self.known = cache if cache.nbytes <= self.memory_bytes else encoded
        return encoded

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        a_ids = self.a.encode(words)
        b_ids = self.b.encode(words)
        is_lossy = ~(self.a.spells(a_ids, words) & self.b.spells(b_ids, words))
        return pa.record_batch(
            {"word": words, "a": a_ids, "b": b_ids, "is_misspelt": is_lossy}
        )
