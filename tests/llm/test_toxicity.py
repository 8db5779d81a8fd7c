"""Tests for ordinal regression parameter recovery and toxicity grading of held-out texts."""

import re
from collections import Counter
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm.ordinal import SparseMatrix, fit_cumulative_link
from lockstep.llm.queries import read_corpus_table, toxicity_grades
from lockstep.llm.toxicity import SeverityOptions, fit_severity_model, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, values

# Synthetic insults, indexed by severity grade.
INSULTS = ["", "pfuzz", "grobnik", "xathrax"]


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.random((8000, 4)) < 0.4
    weights = np.array([2, -1, 0, 3])
    thresholds = np.array([0, 1.5, 4])
    grades = np.searchsorted(thresholds, matrix @ weights + rng.logistic(size=8000))
    features = SparseMatrix(*np.nonzero(matrix), np.ones(matrix.sum()), matrix.shape)
    fitted_params = np.concatenate(
        fit_cumulative_link(features, grades, levels=4, l1=0.1, l2=0.01)
    )
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.15)


def test_predicts_ordinal_grades_and_scores_edge_case_texts_as_non_toxic(spark):
    def make_graded_text(seed):
        return (
            f"{INSULTS[seed % 4]} {generate_text(seed)}, {INSULTS[seed % 4].upper()}!"
        )

    labels = [(seed, seed % 4) for seed in range(200)] + [
        (1, 0),
        (3, 9),
        (4, None),
        (None, 3),
        (777, 3),
        (200, 3),
    ]
    train_docs = documents(
        spark, make_doc_records([*map(make_graded_text, range(200)), None]) * 2
    )
    labels = spark.createDataFrame(labels, "doc_id long, grade int")
    model = fit_severity_model(
        with_conflicting_columns(train_docs, "grade lot"),
        with_conflicting_columns(labels, "text"),
    )

    texts = [
        *map(make_graded_text, range(1000, 1004)),
        f"{generate_text(0, 20_000)} {make_graded_text(1003)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, make_doc_records(texts)), "grade toxic"
    )
    rows = sorted(
        collect_records(score_toxicity(docs, model)), key=lambda row: row["doc_id"]
    )
    assert [row["grade"] for row in rows[:4]] == [0, 1, 2, 3]
    assert [row["expected_severity"] for row in rows[:4]] == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )
    assert [row["toxic"] for row in rows[4:]] == [True] + [False] * len(EDGE_CASE_TEXTS)


def test_predicts_zero_severity_without_toxic_training_examples(spark):
    model = fit_severity_model(
        documents(spark, make_doc_records(["a"])),
        spark.sql("SELECT 0L AS doc_id, 0 AS grade"),
    )
    assert model.predict(pa.array(["a", ""]))["expected_severity"].tolist() == [0, 0]


def test_model_trained_on_binary_labels_generalises_to_held_out_documents(
    spark, test_data_dir
):
    docs = read_corpus_table(spark, f"{test_data_dir}/sf0.1")
    labels = read_corpus_table(spark, f"{test_data_dir}/sf0.1", "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity_model(docs, labels.filter("doc_id % 4 != 0"))
    held_out = docs.join(
        labels.filter("doc_id % 4 = 0").withColumnRenamed("grade", "label"), "doc_id"
    )
    rows = collect_records(score_toxicity(held_out, model).drop("text"))
    assert fmean(row["toxic"] for row in rows if row["label"]) >= 0.9
    assert fmean(row["toxic"] for row in rows if not row["label"]) <= 0.01
    assert {row["grade"] for row in rows} == {0, 1, 2, 3}


def test_vocabulary_is_not_truncated(spark):
    insults = ["".join(letters) for letters in product("bcdfghpqwxyz", repeat=3)]
    texts = [f"{insult} {i}" for insult in insults for i in range(2)] + [
        f"ja {n}" for n in range(9000)
    ]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {2 * len(insults)}) AS grade"
    )
    model = fit_severity_model(
        documents(spark, make_doc_records(texts)),
        labels,
        SeverityOptions(levels=2, l1=0.1),
    )
    assert (
        len(model.terms) == 2 * len(insults) == 3456
        and model.predict(pa.array(insults))["toxic"].all()
    )


def test_query_matches_dense_fit_and_assigns_same_grade_to_tied_counts(spark, tmp_path):
    def count_terms(text):
        words = re.findall(r"[^\W\d_]+", (text or "").lower())
        return Counter(
            words
            + [
                f"{word[:size]}-"
                for word in words
                for size in (3, 5, 7)
                if len(word) >= size
            ]
        )

    def fit_dense_reference(matrix, grades):
        """Fit the same penalised likelihood by proximal gradient descent and return P(grade > k) per threshold."""
        weights = np.zeros(matrix.shape[1])
        thresholds = np.array([-np.inf, 0, 1, 2, np.inf])
        rows = np.arange(len(grades))
        for _ in range(30_000):
            exceedance_probs = 1 / (
                1 + np.exp(thresholds - (matrix @ weights)[:, None])
            )
            upper = exceedance_probs[rows, grades]
            lower = exceedance_probs[rows, grades + 1]
            weights -= 0.01 * (matrix[rows].T @ (upper + lower - 1) + 0.05 * weights)
            weights = np.sign(weights) * np.maximum(np.abs(weights) - 0.01, 0)
            np.subtract.at(
                thresholds, grades, 0.01 * upper * (1 - upper) / (upper - lower)
            )
            np.add.at(
                thresholds, grades + 1, 0.01 * lower * (1 - lower) / (upper - lower)
            )
        return exceedance_probs[:, 1:-1]

    # The toxic texts' tertile boundaries fall within the ties at one and two insults; ties all get the lower grade.
    insult_counts = np.repeat([0, 1, 2, 5], [60, 14, 10, 6])
    texts = [
        f"{generate_text(0, 30)} {seed} {'pfu ' * count}"
        for seed, count in enumerate(insult_counts)
    ] + ["PFU, pfu!", *EDGE_CASE_TEXTS]
    labels = [
        {"doc_id": doc_id, "toxic": int(count > 0)}
        for doc_id, count in enumerate(insult_counts)
    ]
    term_counts = list(map(count_terms, texts))
    toxic_doc_freq, non_toxic_doc_freq = (
        Counter(term for doc_terms in subset for term in doc_terms)
        for subset in (term_counts[60:90], term_counts[:60])
    )
    vocabulary = [
        term
        for term, count in toxic_doc_freq.items()
        if count > 1 and count / 31 >= 3 * non_toxic_doc_freq[term] / 61
    ]
    lengths = [
        sum(count for term, count in doc_terms.items() if term[-1] != "-") / 1000
        for doc_terms in term_counts
    ]
    matrix = np.log1p(
        [
            [*(doc_terms[term] for term in vocabulary), length]
            for doc_terms, length in zip(term_counts, lengths)
        ]
    )
    exceedance_probs = fit_dense_reference(matrix, np.minimum(insult_counts, 3))

    graded_df = toxicity_grades(
        spark, write_corpus(tmp_path, make_doc_records(texts), labels)
    )
    _, severities, grades = zip(
        *values(graded_df, "doc_id", "expected_severity", "grade")
    )
    assert severities == pytest.approx(exceedance_probs.sum(axis=1), abs=0.02)
    assert list(grades[:90]) == np.minimum(insult_counts, 3).tolist()
