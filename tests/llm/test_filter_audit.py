"""Test the byte transducer against pure-Python counts, and the audit against applying the filters sequentially."""

import re
from itertools import permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm.byte_transducer import ByteTransducer, SpanTable
from lockstep.llm.filter_audit import FilterRules, audit_filters, evaluate_filters
from lockstep.llm.queries import filter_interactions
from lockstep.llm.sql import FILTER_INTERACTIONS
from tests.llm.brute_force import split_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, run_sql, values


def test_transducer_matches_reference_counts():
    rng = Random(1)
    fragments = [
        *"aAZ@[é😀#|\x00\x1c\x85\xa0 \t\n\x0b\x0c\r",
        "abcdefgh",
        "abcdefg",
        " a ",
        "ÿ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    for batch in (
        texts + [generate_text(0, 50_000)] + [text or "" for text in EDGE_CASE_TEXTS],
        [""],
        [" ", ""],
    ):
        counts = ByteTransducer("#$%&*|").count(pa.array(["left out", *batch])[1:])
        assert {name: column.tolist() for name, column in counts.items()} == {
            "n_code_points": [len(text) for text in batch],
            "n_capitals": [len(re.findall("[A-Z]", text)) for text in batch],
            "n_symbols": [len(re.findall("[#$%&*|]", text)) for text in batch],
            "n_words": [len(split_words(text)) for text in batch],
            "n_distinct_words": [len(set(split_words(text))) for text in batch],
        }


def test_hash_collisions_are_resolved_by_comparing_bytes():
    text = b"a b a a\x00 samestart1 samestart2 samestart1 b b"
    starts, ends = np.array([match.span() for match in re.finditer(rb"\S+", text)]).T
    table = SpanTable(np.frombuffer(text, np.uint8), starts, ends)
    table.hashes[:] = 0
    assert table.distinct(np.array([7, 0, 2])).tolist() == [5, 0, 1]


def test_filters_handle_threshold_boundaries_and_edge_cases(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct:03}" for i in range(n_words)) + " "

    cases = [
        (make_text(50, 50), ""),
        (make_text(49, 49), "A"),
        (make_text(65, 100), ""),
        (make_text(64, 100), "B"),
        (make_text(100, 100).replace("w", "W", 25), ""),
        (make_text(100, 100).replace("w", "W", 26), "C"),
        (make_text(100, 100).replace("w", "É"), ""),
        (make_text(50, 50) + "|", "D"),
        (make_text(50, 50) + "|", "DE"),
        ("A# A# A#", "ABCD"),
        (None, "A"),
        ("", "AE"),
    ]
    records = make_doc_records(text for text, _ in cases)
    records += [records[0], records[8], records[0] | {"doc_id": None}]
    docs_df = with_conflicting_columns(
        documents(spark, records), "failed digest is_first n_words"
    )
    result_df = evaluate_filters(docs_df)
    assert result_df.columns == [name for name in docs_df.columns if name != "text"]
    expected = sorted([(0, ""), (8, "DE"), *enumerate(failed for _, failed in cases)])
    assert values(result_df, "doc_id", "failed") == [(None, ""), *expected]
    assert set(values(result_df, "digest", "is_first", "n_words")) == {
        ("own", "own", "own")
    }
    assert values(
        evaluate_filters(docs_df.filter("doc_id = 9"), FilterRules(3, 30, 40, "%")),
        "failed",
    ) == [""]


def test_audit_with_custom_filters_and_loss_metrics_matches_sequential_filtering(spark):
    rng = Random(1)
    docs = [
        (rng.choice([1, None]), "".join(rng.sample("xyzq", rng.randrange(4))), n % 3)
        for n in range(200)
    ]
    expected = []
    for year, label in ((1, "1"), (None, "")):
        for order in map("".join, permutations("xyz")):
            passed = [doc for doc in docs if doc[0] == year]
            for step, rule in enumerate(order, 1):
                removed, passed = [doc for doc in passed if rule in doc[1]], [
                    doc for doc in passed if rule not in doc[1]
                ]
                expected.append(
                    (
                        label,
                        order,
                        step,
                        len(passed),
                        len(removed),
                        sum(doc[2] == 0 for doc in removed),
                    )
                )

    evaluated_df = spark.createDataFrame(
        docs, "year int, failed string, rating int"
    ).replace("", None)
    audit_df = audit_filters(
        with_conflicting_columns(evaluated_df, "part step documents"),
        "year",
        "xyz",
        {"unrated": "rating = 0"},
    )
    assert values(
        audit_df, "part", "filter_order", "step", "kept", "removed", "unrated"
    ) == sorted(expected)
    with pytest.raises(ValueError, match="different letters"):
        audit_filters(evaluated_df, "year", "xx")


def test_query_matches_reference_sql(spark, larger_tables, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed % 7, 45 + seed % 14) for seed in range(40)),
        generate_text(1).upper(),
        generate_text(2) + " #",
    ]
    records = [
        row | {"source": ("web", "", None)[row["doc_id"] % 3]}
        for row in make_doc_records(texts * 2)
    ]
    labels = [
        {"doc_id": n // 2, "quality": (0, 1, None)[n % 3], "toxic": n % 5}
        for n in range(150)
    ]
    edge_case_dir = write_corpus(
        tmp_path,
        [*records, *records[:12], {}, {"text": texts[20]}],
        [*labels, {"quality": 1}],
    )
    for tables_dir in (edge_case_dir, larger_tables):
        assert_same_rows(
            collect_records(filter_interactions(spark, tables_dir)),
            run_sql(tables_dir, FILTER_INTERACTIONS),
        )
