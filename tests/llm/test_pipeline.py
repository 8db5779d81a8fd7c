"""End-to-end tests for the corpus pipeline, and empty-input tests for every query."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lockstep.llm import queries
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, values

QUERIES = [
    queries.toxicity_grades,
    queries.personal_data_spans,
    queries.near_duplicate_embeddings,
    queries.document_tokens,
    queries.document_languages,
    queries.source_mix,
    queries.page_texts,
    queries.near_duplicate_documents,
    queries.repeated_passages,
    queries.document_quality,
    queries.token_alignments,
    queries.filter_interactions,
    corpus_pipeline.run,
]


def test_tokenized_output_reflects_every_stage(
    spark, tmp_path, piece_model, calls_of, monkeypatch
):
    records = [
        {
            "doc_id": doc_id,
            "text": generate_text(doc_id, 100, lang),
            "lang": lang,
            "source": source,
        }
        for doc_id, (lang, source) in enumerate(
            [("aa", "x"), ("bb", "y"), ("cc", None)] * 20
        )
    ]
    # This email address is synthetic.
    records[2]["text"] += " ada.9@mail.example.org"
    records[5]["lang"] = None
    near_duplicate = records[8] | {
        "doc_id": 101,
        "text": replace_words(records[8]["text"], 50),
    }
    duplicates = [records[8], records[8] | {"doc_id": 100}, near_duplicate]
    unidentifiable = [
        {"doc_id": 102 + n, "text": text}
        for n, text in enumerate([None, "", "12 34", "ξψω ζθφ"])
    ]
    table = pa.Table.from_pylist(
        records + duplicates + unidentifiable, DOCUMENTS_SCHEMA
    )
    pq.write_table(
        table.append_column("kept", table["doc_id"]), tmp_path / "documents.parquet"
    )

    stage_outputs = calls_of(corpus_pipeline, "staged")
    monkeypatch.setattr(
        "sys.argv",
        f"corpus_pipeline --data {tmp_path} --output {tmp_path}/tokens".split(),
    )
    corpus_pipeline.main()
    rows = collect_records(spark.read.parquet(f"{tmp_path}/tokens"))
    assert [df.columns for df in stage_outputs[:-1]] == [DOCUMENTS_SCHEMA.names] * 4
    assert [df.count() for df in stage_outputs[:3]] == [63, 60, 60]
    row_counts = [67, 63, 60, 60, len(rows), len(rows)]
    expected = zip(
        (name for name, _ in corpus_pipeline.STAGES), row_counts, row_counts[1:]
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/tokens_stages"), "stage", "rows_in", "rows_out"
    ) == sorted(expected)
    assert Counter(row["source"] for row in rows) == pytest.approx(
        {"x": 10, "y": 20, None: 30}, abs=1
    )

    decoded_texts = piece_model.decode(
        pa.array([row["token_ids"] for row in rows])
    ).to_pylist()
    assert decoded_texts == [
        re.sub(r"\S+@\S+", "[EMAIL]", records[row["doc_id"]]["text"]) for row in rows
    ]
    assert {(2, "cc"), (5, "cc")} <= {(row["doc_id"], row["lang"]) for row in rows}


def test_tokenizes_unlabelled_corpus_with_saved_models(spark, tmp_path, monkeypatch):
    def run_cli(args):
        monkeypatch.setattr("sys.argv", f"corpus_pipeline {args}".split())
        corpus_pipeline.main()

    labelled = [
        {"text": generate_text(seed, lang=lang), "lang": lang}
        for lang in ("aa", "bb")
        for seed in range(20)
    ]
    run_cli(f"--data {write_corpus(tmp_path / 'labelled', labelled)} --fit {tmp_path}")
    monkeypatch.delattr(corpus_pipeline, "fit_language_filters")
    monkeypatch.delattr(corpus_pipeline, "fit_to_corpus")
    texts = [
        generate_text(100 + seed, lang=lang)
        for seed in range(4)
        for lang in ("aa", "bb", "cc")
    ]
    model_args = (
        f"--languages {tmp_path}/languages --personal-data {tmp_path}/personal_data"
    )
    run_cli(
        f"--data {write_corpus(tmp_path / 'plain', make_doc_records(texts))} --output {tmp_path}/tokens {model_args}"
    )
    expected = [
        (doc_id, ("aa", "bb")[doc_id % 3], True)
        for doc_id in range(12)
        if doc_id % 3 < 2
    ]
    assert (
        values(spark.read.parquet(f"{tmp_path}/tokens"), "doc_id", "lang", "round_trip")
        == expected
    )


def test_missing_labels_or_tokenizer_raise_before_any_stage_runs(
    spark, tmp_path, monkeypatch, calls_of
):
    stage_outputs = calls_of(corpus_pipeline, "staged")
    with pytest.raises(ValueError, match="label some texts"):
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, make_doc_records([generate_text(0)]))
        )
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="Set TOKENIZER_DIR"):
        corpus_pipeline.run(
            spark,
            write_corpus(tmp_path, make_doc_records([generate_text(0)], lang="aa")),
        )
    assert not stage_outputs


def test_language_stage_without_labels_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, make_doc_records([generate_text(0), None, "12 34"]))
    assert values(
        corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id", "lang"
    ) == [(0, None)]


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    records = make_doc_records(
        [*EDGE_CASE_TEXTS, generate_text(0, 30_000)], lang="aa"
    ) * 2 + [{}, {"text": generate_text(1)}]
    docs_df = with_conflicting_columns(
        documents(spark, records), "score row_key redacted size token_ids"
    )
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda stage: collect_records(stage[1](spark, docs_df, "")),
            corpus_pipeline.STAGES,
        )
    identified, deduplicated, redacted, mixed, tokenized = results

    assert all(
        list(rows[0]) == DOCUMENTS_SCHEMA.names
        for rows in (identified, deduplicated, redacted, mixed)
    )
    texts = [record.get("text") for record in records]
    texts_with_letters = [text for text in texts if any(map(str.isalpha, text or ""))]
    assert Counter(row["text"] for row in identified) == Counter(texts_with_letters)
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [None, None, 0, 1, 2, 3, 5, 6, 7, 8, 9]
    )
    assert Counter(row["text"] for row in redacted) == Counter(texts)
    assert Counter(row["text"] for row in mixed) == Counter(
        text for text in texts if (text or "").strip()
    )
    assert [row["round_trip"] for row in tokenized] == [True] * len(records)


def test_queries_return_empty_results_for_empty_tables(spark, sample_tables, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        ) == [[]] * len(QUERIES)
