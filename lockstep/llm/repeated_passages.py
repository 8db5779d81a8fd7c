"""Passage-level deduplication across a corpus, using sharded Aho-Corasick automata.

1. *Find candidates.* Each window's anchor is its n-gram with the minimum hash. Identical windows have
   identical anchors and a run of adjacent windows shares one, so counting anchors instead of
   windows shuffles a seventh as many rows with no false negatives.
2. *Confirm.* Runs with repeated anchors are grouped by fingerprint: as whole runs if all runs of an
   anchor match, and otherwise per window. Those whose first occurrences are adjacent are merged into
   repeated passages, whose words are extracted from that first occurrence.
3. *Match.* Each shard of documents receives the passages confirmed in it, compiles them into an
   automaton and scans its full texts with it.

Sharding by document means each text is scanned by one automaton regardless of the shard count, and a
passage found in every document is not a hot key. Hashes only select candidates; removal requires an exact
automaton match. A rare collision can therefore leave a duplicate in place, but never removes other text.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, exprs, named_exprs
from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    concat_ranges,
    compute_rolling_hashes,
)
from lockstep.llm.frames import (
    TEXT,
    flat_map_batches,
    set_aside,
    get_shuffle_partitions,
    with_computed_columns,
)
from lockstep.operators.frames import select_once
from lockstep.operators.skew import lookup
from lockstep.options import require
from lockstep.sources.workspace import staged

_PASSAGE_WINDOWS = 256
_SHARD_BYTES = 1 << 18
_MAX_POSITION = 2**62
# Anchors are shuffled in bulk and collisions only add candidates, so 48 bits are enough.
_ANCHOR_MASK = -1 << 16


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also starts earlier in the corpus.

    Earlier means in a smaller doc_id or at a lower offset in the same text; all windows are evaluated on the
    original input. Words are split on ASCII whitespace and compared exactly. `anchor_words` affects only
    performance: n-grams of that length should rarely repeat by chance.

    Every row is returned, with ``n_words``, ``n_removed``, ``removed`` (word index ranges, end
    exclusive) and ``kept_text`` (the remaining words, joined by single spaces). A null text has no words.
    Rows with the same doc_id and text count as one document and get the same result; different texts with the
    same doc_id are ordered by code point. Rows with a null doc_id keep all words and do not affect other rows.
    Output columns overwrite columns of the same name, others are preserved, and empty input gives empty output.
    """
    require(
        min(window_words, anchor_words) >= 1,
        "window_words and anchor_words must be at least 1",
    )
    df, restore_columns = set_aside(docs, "doc_id", "text")
    # All passes reuse this shuffle and every join against it is on doc_id, so the texts are shuffled only once.
    texts = df.filter("doc_id IS NOT NULL").repartition(
        get_shuffle_partitions(df), "doc_id"
    )
    texts = texts.join(_find_exact_duplicates(df), "doc_id", "left").withColumns(
        named_exprs(
            copy_of="try_element_at(originals, md5(text))",
            origin="shiftleft(bigint(dense_rank() OVER (PARTITION BY doc_id ORDER BY text)) - 1, 32)",
        )
    )
    candidates = _find_candidate_spans(
        texts.filter("copy_of IS NULL"), window_words, min(anchor_words, window_words)
    )
    passages = _find_repeated_passages(texts, candidates, window_words)

    # An exact duplicate's full text is a repeated passage and is already on the row, so it needs no lookup.
    full_text_passage = f"array(struct(copy_of AS source, {_MAX_POSITION}L AS place, {TEXT} AS passage))"
    joined = texts.join(passages, "doc_id", "left")
    joined = joined.withColumns(
        named_exprs(passages=f"if(copy_of IS NULL, passages, {full_text_passage})")
    )
    joined = joined.unionByName(df.filter("doc_id IS NULL"), allowMissingColumns=True)

    schema = "n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"
    inputs = [TEXT, "doc_id", "origin", "passages"]
    cleaned = with_computed_columns(
        joined, partial(_deduplicate_shard, window_words), schema, inputs, _SHARD_BYTES
    )
    return restore_columns(
        cleaned,
        n_words="n_words",
        n_removed="n_removed",
        removed="removed",
        kept_text="kept_text",
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each doc_id that duplicates an earlier document, return ``originals``: text digest to smallest doc_id."""
    digests = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").selectExpr(
        "doc_id", "md5(text) AS digest"
    )
    digests = digests.distinct()
    first_seen = (
        digests.groupBy("digest")
        .agg(*aliased_exprs(first="min(doc_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    duplicates = lookup(digests, first_seen, ["digest"]).filter("doc_id > first")
    return staged(
        duplicates.groupBy("doc_id").agg(
            *aliased_exprs(originals="map_from_entries(collect_list((digest, first)))")
        )
    )


class _AnchorRuns:
    """Runs of consecutive windows that share the same anchor occurrence, for a batch of texts.

    `owners`, `places` and `windows` hold each window's text index, word offset and fingerprint. `firsts`,
    `sizes`, `anchors` and `fingerprints` hold each run's first window index, window count and hashes.
    """

    def __init__(self, texts: pa.Array, window_words: int, anchor_words: int) -> None:
        words = Words.of(texts)
        hashes, (self.owners, starts) = words.hashes(), words.window_starts(
            window_words
        )
        self.places = starts - words.offsets[self.owners]
        self.windows = compute_rolling_hashes(hashes, window_words)[starts]

        ngram_hashes = (
            compute_rolling_hashes(hashes, anchor_words).view(np.int64) & _ANCHOR_MASK
        )
        rolling_min, width = ngram_hashes, 1
        while step := min(width, window_words - anchor_words + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchors = rolling_min[starts]
        # A run also ends when its anchor n-gram leaves the window, so identical windows never share a run.
        is_run_start = self.places == 0
        is_run_start[1:] |= (anchors[1:] != anchors[:-1]) | (
            anchors == ngram_hashes[starts]
        )[:-1]
        self.firsts = np.flatnonzero(is_run_start)
        self.sizes, self.anchors = (
            np.diff(self.firsts, append=len(starts)),
            anchors[self.firsts],
        )
        self.fingerprints = (
            np.add.reduceat(self.windows, self.firsts)
            + self.windows[self.firsts] * GOLDEN_RATIO_64
        )


def _find_candidate_spans(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return the fingerprint, doc_id, position and window count of each run or single window with a repeated anchor."""

    def list_anchors(texts: pa.Array, ids: pa.Array) -> dict:
        runs = _AnchorRuns(texts, window_words, anchor_words)
        text_indices = runs.owners[runs.firsts]
        return {
            "anchor": runs.anchors,
            "stretch": runs.fingerprints.astype(np.int32),
            "doc_id": ids.take(text_indices),
        }

    def list_candidates(
        texts: pa.Array,
        ids: pa.Array,
        origins: pa.Array,
        uniform_anchors: pa.Array,
        mixed_anchors: pa.Array,
    ) -> dict:
        runs = _AnchorRuns(texts, window_words, anchor_words)
        whole_runs, split_runs = (
            np.flatnonzero(pc.is_in(runs.anchors, anchors.flatten()))
            for anchors in (uniform_anchors, mixed_anchors)
        )
        single_windows = concat_ranges(runs.firsts[split_runs], runs.sizes[split_runs])
        first_windows = np.concatenate([runs.firsts[whole_runs], single_windows])
        return {
            "fingerprint": np.concatenate(
                [runs.fingerprints[whole_runs], runs.windows[single_windows]]
            ).view(np.int64),
            "doc_id": ids.take(runs.owners[first_windows]),
            "place": origins.to_numpy()[runs.owners[first_windows]]
            + runs.places[first_windows],
            "windows": np.concatenate(
                [runs.sizes[whole_runs], np.ones_like(single_windows)]
            ),
        }

    id_type = texts.select("doc_id").dtypes[0][1]
    anchors = flat_map_batches(
        texts,
        list_anchors,
        f"anchor long, stretch int, doc_id {id_type}",
        [TEXT, "doc_id"],
    )
    counts = anchors.groupBy("anchor").agg(
        *aliased_exprs(is_alike="min(stretch) = max(stretch)", copies="count(*)")
    )
    anchors_by_doc = lookup(anchors, counts.filter("copies > 1"), ["anchor"]).groupBy(
        "doc_id"
    )
    anchors_by_doc = anchors_by_doc.agg(
        *aliased_exprs(
            alike="collect_set(if(is_alike, anchor, NULL))",
            varied="collect_set(if(is_alike, NULL, anchor))",
        )
    )
    schema = f"fingerprint long, doc_id {id_type}, place long, windows long"
    inputs = [TEXT, "doc_id", "origin", "alike", "varied"]
    return flat_map_batches(
        texts.join(anchors_by_doc, "doc_id"), list_candidates, schema, inputs
    )


def _find_repeated_passages(
    texts: DataFrame, candidates: DataFrame, window_words: int
) -> DataFrame:
    """Return the repeated ``passages`` per doc_id, each with the source and position of its first occurrence."""
    first_seen = candidates.groupBy("fingerprint").agg(
        *aliased_exprs(first="min(struct(doc_id, place))", copies="count(*)")
    )
    repeats = lookup(
        candidates, first_seen.filter("copies > 1"), ["fingerprint"]
    ).filter("first < struct(doc_id, place)")
    repeats = repeats.selectExpr(
        "doc_id",
        "first.doc_id AS source",
        "first.place",
        "windows",
        "place - first.place AS shift",
    )

    # Merge adjacent repeats with the same source and shift into a passage. Split long passages at fixed positions.
    window_spec = "PARTITION BY doc_id, source, shift ORDER BY place"
    runs = repeats.withColumns(
        named_exprs(after_gap=f"place > lag(place + windows) OVER ({window_spec})")
    )
    runs = runs.withColumns(
        named_exprs(run=f"count_if(after_gap) OVER ({window_spec})")
    )
    runs = runs.groupBy(
        "doc_id", "source", "shift", "run", *exprs(f"place DIV {_PASSAGE_WINDOWS}")
    )
    passage_refs = runs.agg(
        *aliased_exprs(
            place="min(place)",
            words=f"max(place + windows) - min(place) + {window_words - 1}",
        )
    )
    # passage_refs is read twice. Filter pushdown would make the two plans differ and prevent shuffle reuse.
    passage_refs = select_once(
        passage_refs.select("doc_id", "source", "place", "words").distinct(), "*"
    )

    def extract_passages(
        texts: pa.Array, ids: pa.Array, origins: pa.Array, source_spans: pa.Array
    ) -> dict:
        result = {"source": [], "place": [], "words": [], "passage": []}
        for text, source, origin, spans in zip(
            *(array.to_pylist() for array in (texts, ids, origins, source_spans))
        ):
            words = text.encode().split()
            for position, n_words in (span.values() for span in spans):
                if 0 <= (start := position - origin) < len(words):
                    passage = b" ".join(words[start : start + n_words]).decode()
                    for column, value in zip(
                        result.values(),
                        (source, position, n_words, passage),
                        strict=True,
                    ):
                        column.append(value)
        return result

    source_spans = passage_refs.groupBy(*aliased_exprs(doc_id="source")).agg(
        *aliased_exprs(wanted="collect_set((place, words))")
    )
    schema = f"source {dict(passage_refs.dtypes)['source']}, place long, words long, passage string"
    passages = flat_map_batches(
        texts.join(source_spans, "doc_id"),
        extract_passages,
        schema,
        [TEXT, "doc_id", "origin", "wanted"],
    )
    doc_passages = lookup(passage_refs, passages, ["source", "place", "words"])
    return doc_passages.groupBy("doc_id").agg(
        *aliased_exprs(passages="collect_list((source, place, passage))")
    )


def _encode_word_ids(word_ids: np.ndarray) -> str:
    """Encode each word ID as three characters from disjoint alphabets, so that matches align with word boundaries.

    The first two alphabets are small because the automaton scans a state's transitions linearly.
    """
    digits = np.column_stack(
        [word_ids & 63, 64 + (word_ids >> 6 & 63), 128 + (word_ids >> 12)]
    )
    return digits.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _build_automaton(
    passages: Iterator[tuple[str, int, int]], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton mapping encoded passages to the (source, position, word count) of their first occurrence."""
    first_seen = {}
    for encoded, source, position in passages:
        for start in range(0, len(encoded) // 3 - window_words + 1, _PASSAGE_WINDOWS):
            chunk = encoded[
                3 * start : 3 * (start + _PASSAGE_WINDOWS + window_words - 1)
            ]
            occurrence = (source, position + start, len(chunk) // 3)
            first_seen[chunk] = min(occurrence, first_seen.get(chunk, occurrence))
    automaton = ahocorasick.Automaton()
    for chunk, occurrence in first_seen.items():
        automaton.add_word(chunk, occurrence)
    automaton.make_automaton()
    return automaton


def _deduplicate_shard(
    window_words: int,
    texts: pa.Array,
    ids: pa.Array,
    origins: pa.Array,
    passages: pa.Array,
) -> dict:
    """Scan a shard's documents for its repeated passages and remove every match after the first occurrence."""
    sources, positions, passage_texts = passages.flatten().flatten()
    all_words = Words.of(pa.concat_arrays([texts, passage_texts]))
    encoded, offsets = _encode_word_ids(all_words.ids), all_words.offsets.tolist()
    encoded_texts = [
        encoded[3 * start : 3 * end] for start, end in zip(offsets, offsets[1:])
    ]
    automaton = _build_automaton(
        zip(encoded_texts[len(texts) :], sources.to_pylist(), positions.to_pylist()),
        window_words,
    )

    matches = []
    for encoded, word_offset, doc_id, origin in zip(
        encoded_texts, offsets, ids.to_pylist(), origins.to_pylist()
    ):
        if len(automaton) and doc_id is not None:
            for end_index, (source, position, n_words) in automaton.iter(encoded):
                start = end_index // 3 + 1 - n_words
                if (source, position) < (doc_id, origin + start):
                    matches.append((word_offset + start, word_offset + start + n_words))

    words = Words(
        all_words.vocabulary,
        all_words.ids[: offsets[len(texts)]],
        all_words.counts[: len(texts)],
    )
    is_removed = words.covered(*np.array(matches, np.int64).reshape(-1, 2).T)
    kept_words = pa.ListArray.from_arrays(
        counts_to_offsets(words.sums(~is_removed)),
        words.vocabulary.take(words.ids[~is_removed]),
    )
    return {
        "n_words": words.counts,
        "n_removed": words.sums(is_removed),
        "removed": _marked_spans(words, is_removed),
        "kept_text": pc.binary_join(kept_words, pa.scalar(" ", texts.type)),
    }


def _marked_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Convert a boolean word mask into (start, end) spans of consecutive selected words for each text."""
    padded_mask = np.insert(mask, words.offsets, False)
    edges = np.flatnonzero(padded_mask[1:] != padded_mask[:-1]).reshape(-1, 2)
    padded_offsets = words.offsets + np.arange(len(words.offsets))
    span_offsets = np.searchsorted(edges[:, 0], padded_offsets)
    edges = edges - np.repeat(padded_offsets[:-1], np.diff(span_offsets))[:, None]
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(list(edges.T), ["start", "end"])
    )
