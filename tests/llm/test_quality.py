"""Test quality metrics against a pure-Python implementation, and filter decisions against labels."""

import math
import unicodedata
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from lockstep.llm.frames import deduplicate_rows
from lockstep.llm.quality import (
    QualityRules,
    jensen_shannon_distance,
    score_quality,
    build_language_references,
)
from lockstep.llm.queries import document_quality
from tests.llm.brute_force import compute_base_metrics, split_words
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_records, collect_records, values


def test_jensen_shannon_distance_of_known_distributions():
    actual = jensen_shannon_distance(
        np.array([[7, 0], [0, 3], [5, 5]]), np.array([1.0, 0.0])
    )
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_rejects_low_quality_text_even_when_it_dominates_the_corpus(spark):
    # Deliberately corrupted prose.
    uppercase_text, symbol_text = generate_text(90, 200).upper(), generate_text(
        91, 200
    ).replace(" ", "#$% ")
    keyword_text = " ".join(
        word for word in generate_text(92, 300).split() if len(word) > 2
    )
    corpus = [
        {"text": generate_text(seed, 200, lang), "lang": lang}
        for lang in LANGUAGES
        for seed in range(30)
    ]
    corpus += [{"text": uppercase_text, "lang": "aa"}] * 200 + [
        {"text": generate_text(0), "lang": "rare"},
        *make_doc_records(EDGE_CASE_TEXTS),
    ]
    references = build_language_references(
        with_conflicting_columns(documents(spark, corpus), "digest count")
    )
    assert set(references) == set(LANGUAGES)

    multiline_text = f"{generate_text(93)}\n \n \na b\na b\na b \nx y z\nx y z"
    records = make_doc_records(
        [
            generate_text(94, 50),
            generate_text(95, 30_000),
            multiline_text,
            uppercase_text,
            symbol_text,
            keyword_text,
            generate_text(96, 49),
        ],
        lang="aa",
    )
    for doc_id, lang in enumerate(("aa", None, "rare"), 7):
        records.append(
            {"doc_id": doc_id, "text": generate_text(97, 200, "cc"), "lang": lang}
        )
    records += [{"doc_id": 10, "text": text} for text in EDGE_CASE_TEXTS * 2]
    docs_df = with_conflicting_columns(documents(spark, records), "kept n_words")
    rows = sorted(
        collect_records(score_quality(docs_df, references)),
        key=lambda row: row["doc_id"],
    )
    assert len(rows) == len(records) and all(
        row | compute_base_metrics(row["text"]) == row for row in rows
    )
    assert [row["doc_id"] for row in rows if row["kept"]] == [0, 1, 2, 8, 9]
    assert [row["reference_lang"] for row in rows[7:10]] == ["aa", "cc", "cc"]
    assert all((row["word_distance"] is None) == (row["n_words"] < 40) for row in rows)
    assert set(
        values(score_quality(docs_df, {}), "kept != base_failed", "word_distance")
    ) == {(True, None)}


def test_query_computes_exact_metrics_and_agrees_with_labels(spark, larger_tables):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_records(document_quality(spark, larger_tables))
    }
    for doc in read_records(larger_tables, "documents"):
        assert (
            rows_by_id[doc["doc_id"]] | compute_base_metrics(doc["text"])
            == rows_by_id[doc["doc_id"]]
        )
    labels = [
        label
        for label in read_records(larger_tables, "labels")
        if not rows_by_id[label["doc_id"]]["base_failed"]
    ]
    assert (
        fmean(
            rows_by_id[label["doc_id"]]["kept"] for label in labels if label["quality"]
        )
        >= 0.99
    )
    assert (
        fmean(
            rows_by_id[label["doc_id"]]["kept"]
            for label in labels
            if not label["quality"]
        )
        <= 0.05
    )


def compute_expected_quality(docs):
    """Yield (doc_id, reference_lang, class_distance, word_distance, kept) per document, computed in pure Python."""

    def classify_character(character):
        category = unicodedata.category(character)
        if character.isspace():
            return character in "\n\r"
        if category[0] in "LM":
            return category if category in ("Ll", "Lu") else "letter"
        return (
            category[0]
            if category[0] in "NP" and character not in "#%&*/@\\_[]{}"
            else "symbol"
        )

    def tokenize(text):
        return [
            word.strip(".,;:!?¿¡\"'()«»„“”‘’").lower() for word in split_words(text)
        ]

    def compute_js_distance(observed, reference):
        divergence = 0
        totals = (observed.total() or 1, reference.total())
        for key in observed | reference:
            probs = observed[key] / totals[0], reference[key] / totals[1]
            divergence += sum(p * math.log2(2 * p / sum(probs)) for p in probs if p) / 2
        return math.sqrt(max(divergence, 0))

    def build_histograms(texts, top_words):
        word_bins = (
            word if word in top_words else None
            for text in texts
            for word in tokenize(text)
        )
        return Counter(map(classify_character, "".join(texts))), Counter(word_bins)

    references = {}
    for lang in sorted({doc["lang"] for doc in docs} - {None}):
        texts = {
            doc["text"]
            for doc in docs
            if doc["lang"] == lang
            and not compute_base_metrics(doc["text"])["base_failed"]
        }
        word_counts = Counter(word for text in texts for word in tokenize(text))
        if word_counts.total() >= 1000:
            top_words = sorted(
                set(word_counts) - {""}, key=lambda word: (-word_counts[word], word)
            )[:16]
            references[lang] = top_words, build_histograms(texts, top_words)

    for doc in docs:
        text = doc["text"] or ""
        distances_by_lang = {
            lang: [
                *map(
                    compute_js_distance, build_histograms([text], top_words), histograms
                )
            ]
            for lang, (top_words, histograms) in references.items()
        }
        lang = (
            doc["lang"]
            if doc["lang"] in distances_by_lang
            else min(distances_by_lang, key=lambda lang: sum(distances_by_lang[lang]))
        )
        distances = []
        passes_filter = not compute_base_metrics(text)["base_failed"]
        for distance, n_samples, min_samples, n_bins in zip(
            distances_by_lang[lang],
            (len(text), len(tokenize(text))),
            (100, 40),
            (8, 17),
        ):
            distances.append(distance if n_samples >= min_samples else None)
            passes_filter &= n_samples < min_samples or distance**2 <= 0.27**2 + (
                n_bins - 1
            ) / (4 * math.log(2) * n_samples)
        yield doc["doc_id"], lang, *distances, passes_filter


def test_query_matches_pure_python_implementation(spark, tmp_path):
    # A mix of clean and deliberately corrupted prose.
    transforms = [
        *[str] * 14,
        str.upper,
        str.title,
        lambda text: text.replace(" ", "!! - ", 30),
    ]
    records = [
        {
            "text": transforms[seed % 17](
                generate_text(seed % 37, 30 + 5 * seed, lang)
            ),
            "lang": (lang, lang, None, "zz")[seed % 4],
        }
        for lang in LANGUAGES
        for seed in range(45)
    ]
    records += records[12:17] * 10 + [
        {"text": text, "lang": lang}
        for text in EDGE_CASE_TEXTS
        for lang in ("aa", "rare")
    ]
    data_dir = write_corpus(
        tmp_path, [record | {"doc_id": doc_id} for doc_id, record in enumerate(records)]
    )
    columns = "doc_id", "reference_lang", "class_distance", "word_distance", "kept"
    actual = values(document_quality(spark, data_dir), *columns)
    for row, expected in zip(
        actual,
        compute_expected_quality(read_records(data_dir, "documents")),
        strict=True,
    ):
        # Empty text is equidistant from all languages up to rounding error, so its reference_lang may differ.
        assert row[2:] == pytest.approx(expected[2:]) and (
            row[1] == expected[1] or not records[row[0]]["text"]
        )
    assert 0.2 < fmean(row[-1] for row in actual) < 0.8


def test_unrelated_rows_do_not_affect_filter_decisions(spark):
    texts = [
        *(generate_text(seed, 200) for seed in range(30)),
        *[generate_text(90, 200).upper()] * 200,
    ]
    docs_df = documents(spark, make_doc_records(texts, lang="aa"))
    unrelated_df = spark.range(1000, 2_001_000).selectExpr(
        "id AS doc_id", "'aa' AS lang"
    )
    for corpus_df in (
        docs_df,
        docs_df.unionByName(unrelated_df, allowMissingColumns=True),
    ):
        assert values(
            score_quality(docs_df, build_language_references(corpus_df)).filter("kept"),
            "doc_id",
        ) == list(range(30))


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_deduplication_is_exact_regardless_of_filter_saturation(spark, filter_words):
    df = spark.range(3000).selectExpr(
        "nullif(if(id < 1000, id % 300, id), 7) AS `a.b`", "id % 2 AS count"
    )
    assert values(deduplicate_rows(df, filter_words), "`a.b`", "count") == values(
        df.distinct(), "`a.b`", "count"
    )


def test_builds_reference_for_every_language_and_breaks_ties_alphabetically(spark):
    corpus_df = documents(
        spark, [{"text": generate_text(0, 60), "lang": f"l{i:03}"} for i in range(260)]
    )
    references = build_language_references(
        corpus_df, QualityRules(min_reference_words=50)
    )
    assert len(references) == 260
    docs_df = documents(
        spark, [{"text": generate_text(1), "lang": lang} for lang in (None, "l259")]
    )
    scored_df = score_quality(docs_df, dict(sorted(references.items(), reverse=True)))
    assert values(scored_df, "lang", "reference_lang") == [
        (None, "l000"),
        ("l259", "l259"),
    ]
