"""Detect and redact personally identifiable information (PII).

Fixed patterns run first, and their spans are always kept. A semi-Markov model then reads every token and
predicts the boundaries and kinds of additional spans: obfuscated email addresses, national phone numbers, mistyped
card numbers, IBANs, social security numbers, secrets, names, street addresses and MAC addresses. Once a name or
secret is detected, its other occurrences in the same text also become candidates.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.functions.sql import literal
from lockstep.llm.frames import (
    TEXT,
    flat_map_batches,
    hash_sample,
    set_aside,
    with_computed_columns,
)
from lockstep.llm.pii_examples import generate_synthetic_examples
from lockstep.llm.pii_features import SegmentFeatures, build_vocabulary
from lockstep.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from lockstep.llm.pii_tokens import Tokens
from lockstep.llm.saved import load_model, save_model
from lockstep.llm.semi_markov import Segment, SegmentModel
from lockstep.options import require
from lockstep.sources.workspace import staged

KINDS = (*PATTERN_KINDS, "iban", "ssn", "secret", "name", "street", "mac")

_MODEL_FORMAT = "personal data model, version 2"
_PROPAGATED_KINDS = (KINDS.index("secret"), KINDS.index("name"))
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_SEARCH_SLICE_BYTES = 1 << 18
# Match up to six consecutive words, including punctuation, code and whitespace. Phrases are used as non-PII training
# text, so no word may contain an at sign or more than one digit.
_PLAIN_WORD = r"(?=\S)[^\s@0-9]{0,40}+[0-9]?+[^\s@0-9]{0,40}+(?!\S)"
_PHRASE = literal(rf"(?<!\S){_PLAIN_WORD}(?:\s{{1,40}}+{_PLAIN_WORD}){{0,5}}")


@dataclass(frozen=True)
class SpanFinder:
    """A PII detector that combines the fixed patterns with a fitted model and its vocabulary of word hashes."""

    model: SegmentModel
    vocabulary: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SpanFinder":
        """Load a finder written by `save`."""
        _, arrays = load_model(spark, path, _MODEL_FORMAT)
        return cls(vocabulary=arrays.pop("vocabulary"), model=SegmentModel(**arrays))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the finder as a table."""
        save_model(
            spark,
            path,
            _MODEL_FORMAT,
            {},
            vars(self.model) | {"vocabulary": self.vocabulary},
        )

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern spans and the combined pattern and model spans of each text, sorted by start offset."""
        pattern_matches = [pattern_spans(text) for text in texts.to_pylist()]
        spans_by_text = zip(
            pattern_matches, self.model_spans(texts, pattern_matches), strict=True
        )
        return pattern_matches, [
            sorted(matched + predicted, key=lambda span: span.start)
            for matched, predicted in spans_by_text
        ]

    def model_spans(
        self, texts: pa.Array, excluded_spans: Sequence[Sequence[Span]] = ()
    ) -> list[list[Span]]:
        """Return the highest-scoring labelling of each full text that does not overlap its `excluded_spans`."""
        tokens = Tokens(texts)
        lattice = SegmentFeatures(
            tokens, self.vocabulary, _to_global_offsets(tokens, excluded_spans)
        )
        candidates = list(self.model.contenders(lattice))
        best_segments = self.model.best_labelling(candidates)
        if repeated_mentions := list(
            _find_repeated_mentions(lattice, best_segments, self.vocabulary)
        ):
            best_segments = self.model.best_labelling(candidates + repeated_mentions)

        spans_by_text = [[] for _ in range(len(texts))]
        for start, end, kind, _ in best_segments:
            text_offset = tokens.origins[text_index := tokens.texts_of(start)]
            char_start = int(tokens.starts[start] - text_offset)
            char_end = int(tokens.ends[end - 1] - text_offset)
            spans_by_text[text_index].append(Span(char_start, char_end, KINDS[kind]))
        return spans_by_text


def fit_span_finder(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 3
) -> SpanFinder:
    """Fit the model on full texts and their labelled spans, which are expanded to token boundaries.

    A span that crosses a line break, exceeds the maximum segment length or overlaps an earlier span is treated
    as non-PII text. With no examples, the model adds nothing to the pattern matches.
    """
    texts, spans = zip(("", ()), *examples, strict=True)
    kinds = [span.kind for text_spans in spans for span in text_spans]
    require(set(kinds) <= set(KINDS), f"The kinds of spans must be among {KINDS}")
    tokens = Tokens(pa.array(texts, pa.large_string()))
    vocabulary = build_vocabulary(tokens)
    lattice, (char_starts, char_ends) = SegmentFeatures(
        tokens, vocabulary
    ), _to_global_offsets(tokens, spans)

    gold_segments = []
    starts = np.searchsorted(tokens.ends, char_starts, "right")
    ends = np.searchsorted(tokens.starts, char_ends)
    for start, end, kind in sorted(zip(starts, ends, kinds, strict=True)):
        if 0 < end - start <= lattice.reach[start] and not (
            gold_segments and start < gold_segments[-1][1]
        ):
            gold_segments.append((start, end, KINDS.index(kind)))
    model = SegmentModel.blank(lattice, len(KINDS))
    model.fit(lattice, gold_segments, epochs)
    return SpanFinder(model, vocabulary)


def fit_to_corpus(
    docs: DataFrame,
    labelled_df: DataFrame | None = None,
    sample_size: int = 1000,
    num_examples: int = 6000,
) -> SpanFinder:
    """Fit the model on `num_examples` synthetic sentences and any (text, spans) rows in `labelled_df`.

    The sentences draw uniformly from all phrases and pattern matches in a sample of `sample_size` full texts.
    At most `sample_size` labelled rows are used. Null texts are skipped, and null spans are treated as empty.
    """

    def extract_pattern_matches(texts: pa.Array) -> dict:
        matches = [
            (span.kind, text[span.start : span.end])
            for text in texts.to_pylist()
            for span in pattern_spans(text)
        ]
        return {
            "kind": [kind for kind, _ in matches],
            "value": [value for _, value in matches],
        }

    def collect_distinct_sample(df: DataFrame, count: int) -> list:
        return df.distinct().orderBy(F.xxhash64(*df.columns)).limit(count).collect()

    sample_df = staged(hash_sample(docs.select("text"), "text", sample_size))
    phrases = collect_distinct_sample(
        sample_df.selectExpr(
            f"explode(regexp_extract_all({TEXT}, {_PHRASE}, 0)) AS phrase"
        ),
        8 * num_examples,
    )
    corpus_values = collect_distinct_sample(
        flat_map_batches(
            sample_df, extract_pattern_matches, "kind string, value string"
        ),
        num_examples,
    )
    training_examples = generate_synthetic_examples(
        [row.phrase for row in phrases], corpus_values, num_examples
    )
    if labelled_df is not None:
        valid_df = labelled_df.filter("text IS NOT NULL").selectExpr(
            f"{TEXT} AS text", "coalesce(spans, array()) AS spans"
        )
        for text, spans in hash_sample(valid_df, "text", sample_size).collect():
            training_examples.append(
                (text, [Span(span.start, span.end, span.kind) for span in spans])
            )
    return fit_span_finder(training_examples)


def find_personal_data(docs: DataFrame, finder: SpanFinder) -> DataFrame:
    """Scan each full ``text`` and add ``pattern_spans`` (pattern matches) and ``spans`` (those plus model predictions).

    A span is (start, end, kind), with code point offsets and an exclusive end. Spans are sorted by start, then
    in `KINDS` order. Only pattern spans can overlap. Ties between labellings go to the one with fewer spans,
    then to the one whose last differing span ends first, has the earlier kind, or starts first. A null or
    empty text has no spans. Every row, including duplicates, is processed independently, without a shuffle.
    Output columns overwrite existing columns of the same name, all other columns are preserved, and empty
    input gives empty output.
    """

    def find_spans(texts: pa.Array) -> dict:
        return dict(zip(("pattern_spans", "spans"), finder.find(texts), strict=True))

    return with_computed_columns(
        docs,
        find_spans,
        f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        slice_size=_SEARCH_SLICE_BYTES,
    )


def redact_personal_data(docs: DataFrame, finder: SpanFinder) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's kind. All rows are preserved, and null text stays null.
    """

    def redact_batch(texts: pa.Array) -> dict:
        texts_with_spans = zip(texts, finder.find(texts)[1], strict=True)
        return {
            "redacted": [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    df, restore = set_aside(docs, "text")
    redacted_df = with_computed_columns(
        df, redact_batch, "redacted string", slice_size=_SEARCH_SLICE_BYTES
    )
    return restore(redacted_df, text="coalesce(redacted, text)")


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _to_global_offsets(tokens: Tokens, spans: Sequence[Sequence[Span]]) -> np.ndarray:
    """Convert per-text spans to arrays of start and end code point offsets within the whole batch."""
    offsets = [
        (text_offset + span.start, text_offset + span.end)
        for text_offset, text_spans in zip(tokens.origins, spans)
        for span in text_spans
    ]
    return np.array(offsets, np.int64).reshape(-1, 2).T


def _find_repeated_mentions(
    lattice: SegmentFeatures, segments: Sequence[Segment], vocabulary: np.ndarray
) -> Iterator[Segment]:
    """Yield the other occurrences of each detected name or secret in the same text, using its highest detected score.

    Single words in `vocabulary` are skipped, as they are too common to reliably mean the same thing elsewhere.
    """
    tokens = lattice.tokens
    mentions = [
        segment
        for segment in segments
        if segment.kind in _PROPAGATED_KINDS
        and (
            segment.end - segment.start > 1
            or tokens.hashes[segment.start] not in vocabulary
        )
    ]
    best_mentions = {
        (
            tokens.texts_of(segment.start),
            tokens.spelling(segment.start, segment.end),
        ): segment
        for segment in sorted(mentions, key=lambda segment: segment.score)
    }
    lengths = {segment.end - segment.start for segment in mentions}
    detected_ranges = {segment[:2] for segment in mentions}
    first_token_hashes = pa.array(
        tokens.hashes[[segment.start for segment in mentions]]
    )
    starts = np.flatnonzero(pc.is_in(tokens.hashes, first_token_hashes))
    for start, text_index in zip(starts.tolist(), tokens.texts_of(starts), strict=True):
        for end in (
            start + length
            for length in sorted(lengths)
            if length <= lattice.reach[start]
        ):
            if (start, end) not in detected_ranges and (
                mention := best_mentions.get((text_index, tokens.spelling(start, end)))
            ):
                yield mention._replace(start=start, end=end)
