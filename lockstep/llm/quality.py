"""Quality filtering based on simple counts and each document's distance from a per-language reference.

Each document has two histograms: one over character classes and one over a language's most common
words. Each is compared with the corresponding corpus-wide histogram using Jensen-Shannon distance.
"""

import unicodedata
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.llm.arrays import Words, to_code_points, counts_to_run_ids
from lockstep.llm.frames import (
    TEXT,
    deduplicate_rows,
    flat_map_batches,
    with_computed_columns,
)

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "other letter",
    "digit",
    "space",
    "line break",
    "punctuation",
    "symbol",
)

_SYMBOLS = b"#*$%&|<>"
# Unicode classifies these as punctuation, but they are rare in prose.
_RARE_PUNCTUATION = "#%&*/@\\_[]{}"
# Characters trimmed from both ends of a word before lookup.
_WORD_TRIM_CHARS = ".,;:!?¿¡\"'()«»„“”‘’"
_COUNT_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words covered by trigrams that repeat within the text.
        max_class_distance, max_word_distance: Maximum distances from the reference for a very long
            text. The thresholds are relaxed for shorter texts to allow for sampling noise.
        min_characters, min_compared_words: Minimum lengths for comparing histograms; shorter texts are too noisy.
        common_words: Number of most frequent words that get their own histogram bin.
        min_reference_words: Minimum number of words required to build a language's reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.27
    max_word_distance: float = 0.27
    min_characters: int = 100
    min_compared_words: int = 40
    common_words: int = 16
    min_reference_words: int = 1000


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over `CHARACTER_CLASSES` and over its common `words` plus a final "other" bin."""

    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon_distance(counts: np.ndarray, ref_probs: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance, from 0 to 1, between each row of counts and a reference distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(values: np.ndarray) -> np.ndarray:
        return -(values * np.log2(np.where(values > 0, values, 1))).sum(axis=-1)

    return np.sqrt(
        (
            entropy((probs + ref_probs) / 2) - (entropy(probs) + entropy(ref_probs)) / 2
        ).clip(0, 1)
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> dict[str, LanguageReference]:
    """Build a reference for each ``lang`` from all of its texts that pass the length and repetition rules.

    Texts are deduplicated per language so that duplicated spam cannot dominate a reference. Rows in other
    languages or without text do not affect it. Ties in word frequency are broken by code point order.
    Rows with a null language are skipped.
    """
    texts = deduplicate_rows(
        docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    )
    schema = "lang string, kind string, item string, uses long"
    counts = flat_map_batches(
        texts,
        partial(_count_words_and_classes, rules),
        schema,
        [TEXT, "lang"],
        _COUNT_BATCH_BYTES,
    )
    counts = counts.groupBy("lang", "kind", "item").agg(
        *aliased_exprs(uses="sum(uses)")
    )
    # Spark pushes the rank limit below this window's shuffle, so each task shuffles only its top-ranked rows.
    rank = "row_number() OVER (PARTITION BY lang, kind ORDER BY uses DESC, item)"
    top_items = counts.withColumns(named_exprs(rank=rank)).filter(
        f"rank <= {max(rules.common_words, len(CHARACTER_CLASSES))}"
    )
    histograms = top_items.groupBy("lang").agg(
        *aliased_exprs(
            total="sum(uses) FILTER (WHERE kind = 'total')",
            classes="collect_list((item, uses)) FILTER (WHERE kind = 'class')",
            words=f"collect_list((item, uses)) FILTER (WHERE kind = 'word' AND rank <= {rules.common_words})",
        )
    )

    references = {}
    for row in histograms.filter(
        f"total >= {max(rules.min_reference_words, 1)}"
    ).collect():
        class_counts = np.array([dict(row.classes)[name] for name in CHARACTER_CLASSES])
        words = dict(sorted(row.words))
        word_counts = np.array([*words.values(), row.total - sum(words.values())])
        references[row.lang] = LanguageReference(
            class_counts / class_counts.sum(), list(words), word_counts / row.total
        )
    return references


def score_quality(
    docs: DataFrame,
    references: dict[str, LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics over the full text, and a ``kept`` flag, to each (text, lang) row.

    ``n_words``: words split on ASCII whitespace. ``word_chars``: code points in those words. ``n_symbols``:
    occurrences of ``#*$%&|<>``. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words covered by repeated trigrams. ``base_failed``: too few words
    or too many repeated words. ``class_distance`` and ``word_distance`` are measured against
    ``reference_lang``, which is ``lang`` or, if that is null or has no reference, the nearest language
    by the sum of both distances, with ties broken by code point order.

    A distance is null, and does not fail the row, if the text is too short or there are no references.
    A null text has no words. Rows, including duplicates, are scored independently, without a shuffle.
    Output columns overwrite columns of the same name, others are preserved, and empty input gives empty output.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, reference_lang string, class_distance double, word_distance double"
    )
    return with_computed_columns(
        docs, partial(_score_batch, references, rules), schema, [TEXT, "lang"]
    )


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "line break" if character in "\n\r" else "space"
    if category[0] in "LM":
        return {"Ll": "lower", "Lu": "upper"}.get(category, "other letter")
    if category[0] == "P" and character not in _RARE_PUNCTUATION:
        return "punctuation"
    return "digit" if category[0] == "N" else "symbol"


def _histograms(bins: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Split `bins` into consecutive segments of the given lengths and return one histogram row per segment."""
    return np.bincount(
        counts_to_run_ids(lengths) * n_bins + bins, minlength=len(lengths) * n_bins
    ).reshape(-1, n_bins)


def _class_histograms(texts: pa.Array) -> np.ndarray:
    codes, offsets = to_code_points(texts)
    classes = np.zeros(int(codes.max(initial=0)) + 1, np.uint8)
    classes[codes] = 1
    unique_codes = np.flatnonzero(classes)
    classes[unique_codes] = [
        CHARACTER_CLASSES.index(_character_class(chr(code))) for code in unique_codes
    ]
    return _histograms(classes[codes], np.diff(offsets), len(CHARACTER_CLASSES))


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(vocabulary, _WORD_TRIM_CHARS))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram occurring more than once in that text."""
    keys, starts = words.window_starts(3)
    for offset in range(3):
        if int(keys.max(initial=0) + 1) * len(words.vocabulary) >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(words.vocabulary) + words.ids[starts + offset]
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(zero_copy_only=False)
    return words.sums(words.covered(starts[is_repeated], starts[is_repeated] + 3))


def _fails_base_rules(
    words: Words, n_repeat_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (words.counts < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.counts
    )


def _count_words_and_classes(
    rules: QualityRules, texts: pa.Array, languages: pa.Array
) -> dict:
    """Return word frequencies, character class frequencies and the total word count for each language."""
    words = Words.of(texts)
    class_counts = _class_histograms(texts)
    languages = languages.dictionary_encode()
    lang_ids = np.where(
        _fails_base_rules(words, _count_repeated_words(words), rules),
        -1,
        languages.indices.to_numpy(),
    )
    normalized = _normalize_words(words.vocabulary).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[words.ids]
    word_lang_ids = np.repeat(lang_ids, words.counts)

    batches = []
    for lang_id, language in enumerate(languages.dictionary):
        word_counts = np.bincount(
            word_ids[word_lang_ids == lang_id], minlength=len(normalized.dictionary)
        )
        word_mask = (word_counts > 0) & (
            pc.binary_length(normalized.dictionary).to_numpy() > 0
        )
        for kind, items, counts in (
            ("word", normalized.dictionary.filter(word_mask), word_counts[word_mask]),
            (
                "class",
                pa.array(CHARACTER_CLASSES, texts.type),
                class_counts[lang_ids == lang_id].sum(axis=0),
            ),
            ("total", pa.array([""], texts.type), [word_counts.sum()]),
        ):
            columns = {
                "lang": pa.repeat(language, len(items)),
                "kind": pa.repeat(kind, len(items)),
            }
            batches.append(pa.record_batch(columns | {"item": items, "uses": counts}))
    return pa.concat_batches(batches)


def _compute_base_metrics(texts: pa.Array, words: Words, rules: QualityRules) -> dict:
    n_symbols, n_dup_lines = [], []
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        n_dup_lines.append(len(lines) - len(set(lines)))
        n_symbols.append(len(text) - len(text.translate(None, _SYMBOLS)))
    n_repeat_words = _count_repeated_words(words)
    return {
        "n_words": words.counts,
        "word_chars": words.sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": _fails_base_rules(words, n_repeat_words, rules),
    }


def _distance_threshold(
    max_distance: float, n_bins: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Relax `max_distance` by twice the divergence expected for samples of these sizes drawn from the reference."""
    return np.sqrt(
        max_distance**2
        + 2 * (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    )


def _match_references(
    references: list[LanguageReference],
    declared_ids: np.ndarray,
    class_counts: np.ndarray,
    words: Words,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's reference index and both distances, using the nearest one where `declared_ids` is -1."""
    normalized = _normalize_words(words.vocabulary)
    common_words = pa.array(
        [word for reference in references for word in reference.words], normalized.type
    ).dictionary_encode()
    bins = (
        pc.index_in(normalized, common_words.dictionary)
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    sorted_keys = np.sort(
        (counts_to_run_ids(words.counts) * len(common_words) + bins)[bins >= 0]
    )
    ref_bins = np.split(
        common_words.indices.to_numpy(),
        np.cumsum([len(reference.words) for reference in references]),
    )

    best_ids = declared_ids.copy()
    best_distances = np.full((2, len(declared_ids)), np.inf)
    for lang_id in (
        range(len(references)) if (declared_ids < 0).any() else np.unique(declared_ids)
    ):
        text_indices, reference = (
            np.flatnonzero((declared_ids == lang_id) | (declared_ids < 0)),
            references[lang_id],
        )
        lookup_keys = text_indices[:, None] * len(common_words) + ref_bins[lang_id]
        counts = np.searchsorted(sorted_keys, lookup_keys, "right") - np.searchsorted(
            sorted_keys, lookup_keys
        )
        counts = np.column_stack(
            [counts, words.counts[text_indices] - counts.sum(axis=1)]
        )
        class_distance = jensen_shannon_distance(
            class_counts[text_indices], reference.class_shares
        )
        distances = np.array(
            [class_distance, jensen_shannon_distance(counts, reference.word_shares)]
        )
        is_nearer = distances.sum(axis=0) < best_distances[:, text_indices].sum(axis=0)
        (
            best_ids[text_indices[is_nearer]],
            best_distances[:, text_indices[is_nearer]],
        ) = (lang_id, distances[:, is_nearer])
    return best_ids, best_distances


def _score_batch(
    references: dict[str, LanguageReference],
    rules: QualityRules,
    texts: pa.Array,
    languages: pa.Array,
) -> dict:
    words = Words.of(texts)
    result = _compute_base_metrics(texts, words, rules)
    result["kept"] = ~result["base_failed"]
    if not references:
        return result | dict.fromkeys(
            ("reference_lang", "class_distance", "word_distance"), [None] * len(texts)
        )

    class_counts = _class_histograms(texts)
    ref_langs = pa.array(sorted(references), languages.type)
    declared_ids = pc.index_in(languages, ref_langs).fill_null(-1).to_numpy()
    best_ids, (class_distance, word_distance) = _match_references(
        [references[name] for name in sorted(references)],
        declared_ids,
        class_counts,
        words,
    )
    result["reference_lang"] = ref_langs.take(best_ids)
    class_check = (
        class_counts.sum(axis=1),
        rules.min_characters,
        rules.max_class_distance,
        len(CHARACTER_CLASSES),
    )
    word_check = (
        words.counts,
        rules.min_compared_words,
        rules.max_word_distance,
        rules.common_words + 1,
    )
    for name, distance, (sample_sizes, min_size, max_distance, n_bins) in (
        ("class_distance", class_distance, class_check),
        ("word_distance", word_distance, word_check),
    ):
        result[name] = pa.array(distance, mask=sample_sizes < min_size)
        result["kept"] &= (sample_sizes < min_size) | (
            distance <= _distance_threshold(max_distance, n_bins, sample_sizes)
        )
    return result
