"""Test language identification on held-out texts."""

import re
import zlib
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from lockstep.llm.languages import (
    FilterOptions,
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    filter_by_language_score,
)
from lockstep.llm.queries import document_languages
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

LABELLED_DOCS = [
    {"text": generate_text(seed, lang=lang), "lang": lang}
    for lang in LANGUAGES
    for seed in range(30)
]
# CJK characters, which none of the training languages use.
UNKNOWN_LANGUAGE_TEXT = " ".join(
    "".join(
        chr(0x4E00 + (word_idx * 97 + char_idx * 31) % 2000) for char_idx in range(6)
    )
    for word_idx in range(900)
)


@pytest.fixture(scope="module")
def filters(spark):
    invalid_docs = [
        {"text": None, "lang": "zz"},
        {"text": "", "lang": "zz"},
        {"text": generate_text(0), "lang": None},
    ]
    return fit_language_filters(
        with_conflicting_columns(
            documents(spark, LABELLED_DOCS * 2 + invalid_docs), "number rate"
        )
    )


def test_handles_short_mixed_language_and_edge_case_texts(spark, filters):
    texts = [generate_text(99, 4, lang) for lang in LANGUAGES] + [
        f"{generate_text(99, 300, 'aa')} {generate_text(99, 30_000, 'cc')}".upper()
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            make_doc_records(
                [*texts, UNKNOWN_LANGUAGE_TEXT, *EDGE_CASE_TEXTS], lang="bb"
            ),
        ),
        "score lang_pred",
    )
    predictions = [
        row[1:]
        for row in values(
            identify_languages(docs_df, filters), "doc_id", "lang_pred", "score"
        )
    ]
    assert [lang for lang, _ in predictions[:4]] == [*LANGUAGES, "cc"]
    assert all(0.9 < score <= 1 for _, score in predictions[:4])
    assert predictions[4][0] in LANGUAGES and predictions[4][1] < 0.01
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS]
    assert [
        prediction == ("und", 0) for prediction in predictions[5:]
    ] == has_no_letters

    filtered_df = filter_by_language_score(docs_df.filter("doc_id < 8"), filters)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "lang", "score") == [
        (n, lang, "own") for n, lang in enumerate([*LANGUAGES, "cc"])
    ]


def test_score_corrects_for_false_positives_in_undersized_filters(spark):
    undersized_filters = fit_language_filters(
        documents(spark, LABELLED_DOCS), FilterOptions(slot_bits=11)
    )
    assert undersized_filters.false_positive_rates.max() > 0.3
    predictions = undersized_filters.predict(
        pa.array(
            [
                UNKNOWN_LANGUAGE_TEXT,
                *(generate_text(99, lang=lang) for lang in LANGUAGES),
            ]
        )
    )
    assert predictions["score"][0] < 0.1
    assert list(predictions["lang_pred"][1:]) == list(LANGUAGES)


@pytest.mark.parametrize("count", [11, 260])
def test_fit_learns_all_languages_regardless_of_count(spark, count):
    def make_text(lang_idx, seed):
        return generate_text(seed).translate(
            {code: 0x5000 + 32 * lang_idx + code for code in range(97, 123)}
        )

    labelled = [
        {"text": make_text(i, seed), "lang": f"l{i}"}
        for i in range(count)
        for seed in range(3)
    ]
    filters = fit_language_filters(
        documents(spark, labelled), FilterOptions(max_bytes=1 << 20)
    )
    predictions = filters.predict(pa.array([make_text(i, 9) for i in range(count)]))
    assert list(predictions["lang_pred"]) == [f"l{i}" for i in range(count)]
    assert predictions["score"].min() > 0.4 and filters.masks.nbytes <= 1 << 20


def test_load_preserves_predictions_and_rejects_unrelated_tables(
    spark, filters, tmp_path
):
    filters.save(spark, f"{tmp_path}/filters")
    loaded = LanguageFilters.load(spark, f"{tmp_path}/filters")
    texts = pa.array([UNKNOWN_LANGUAGE_TEXT, "", generate_text(77, lang="bb")])
    assert loaded.options == filters.options
    assert all(
        (actual == filters.predict(texts)[name]).all()
        for name, actual in loaded.predict(texts).items()
    )
    with pytest.raises(ValueError, match="holds no language filters"):
        LanguageFilters.load(spark, f"{write_corpus(tmp_path, [])}/documents.parquet")


def test_ties_are_broken_by_document_count_then_alphabetically(spark):
    labelled = [("ab", "y"), ("ab!", "y"), ("ab", "x"), ("cd", "w"), ("cd", "v")]
    filters = fit_language_filters(
        documents(spark, [{"text": text, "lang": lang} for text, lang in labelled])
    )
    assert list(filters.predict(pa.array(["ab", "cd"]))["lang_pred"]) == ["y", "v"]


def test_query_matches_exact_ngram_sets_and_ignores_held_out_labels(spark, tmp_path):
    def extract_ngrams(text):
        normalized = re.sub(
            " +",
            " ",
            "".join(char if char.isalpha() else " " for char in f" {text.lower()} "),
        )
        return [
            normalized[start : start + n]
            for n in (2, 3, 4, 5)
            for start in range(len(normalized) - n + 1)
        ]

    langs = list(LANGUAGES)
    texts = [
        f"{generate_text(n, 40, langs[n % 3])}. {generate_text(n, n % 11, langs[n // 3 % 3]).upper()}"
        for n in range(90)
    ]
    records = [
        record | {"lang": langs[record["doc_id"] % 3]}
        for record in make_doc_records(texts)
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(90)]
    counts = {lang: Counter() for lang in langs}
    for record, is_held_out in zip(records, held_out):
        counts[record["lang"]].update(
            [] if is_held_out else extract_ngrams(record["text"])
        )
    totals = {lang: counter.total() for lang, counter in counts.items()}
    max_freq = {
        gram: max(counts[lang][gram] / totals[lang] for lang in langs)
        for counter in counts.values()
        for gram in counter
    }
    ngram_sets = {
        lang: {
            gram
            for gram, n in counts[lang].items()
            if n / totals[lang] >= max_freq[gram] / 4
        }
        for lang in langs
    }

    # Deliberately corrupt the held-out labels to detect label leakage.
    corrupted = [
        record | {"lang": "zz"} if is_held_out else record
        for record, is_held_out in zip(records, held_out)
    ]
    predictions, corrupted_predictions = (
        values(
            document_languages(spark, write_corpus(tmp_path / name, rows)),
            "doc_id",
            "lang_pred",
            "score",
        )
        for name, rows in (("true", records), ("spoilt", corrupted))
    )
    assert predictions == corrupted_predictions
    for (_, lang, score), text in zip(predictions, texts, strict=True):
        hit_rates = {
            lang: fmean(gram in ngram_sets[lang] for gram in extract_ngrams(text))
            for lang in langs
        }
        assert lang == max(hit_rates, key=hit_rates.get) and score == pytest.approx(
            hit_rates[lang], abs=0.01
        )


def test_query_is_accurate_on_held_out_split(spark, larger_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_records(larger_tables, "documents")
    }
    rows = collect_records(document_languages(spark, larger_tables))
    assert len(rows) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert (
        fmean(
            row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
        )
        >= 0.99
    )
