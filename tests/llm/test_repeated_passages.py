"""Test repeated passage removal against a brute-force implementation that tracks every window seen."""

from random import Random

import pytest

from lockstep.llm import sql
from lockstep.llm.queries import repeated_passages
from lockstep.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, run_sql


@pytest.mark.parametrize(("window", "anchor"), [(20, 8), (6, 2)])
def test_removes_all_repeat_occurrences_and_preserves_other_text(spark, window, anchor):
    rng = Random(1)
    source_words = generate_text(0, 900).split()
    passages = [
        " ".join(source_words[start:][: rng.choice((19, 20, 21, 60, 600))])
        for start in rng.sample(range(800), 40)
    ]
    texts = [
        f"{generate_text(seed, seed % 30)}\n{passage} {generate_text(-seed, 9)}"
        for seed, passage in enumerate(passages, 1)
    ]
    texts += [" ".join(rng.choices("ab", k=120)) for _ in range(20)]
    texts += [
        f"{generate_text(50, period)} " * (70 // period + 1)
        for period in (1, 3, 7, 13, 25)
    ]
    texts += [
        " ".join(source_words),
        "\t".join(source_words),
        replace_words(" ".join(source_words), 5, 300),
        f"{'y' * 50_000} {passages[0]}",
    ] * 2
    rng.shuffle(texts)
    records = make_doc_records([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    records += [*records[:9], *({"doc_id": 3, "text": text} for text in texts[20:26])]
    records.append({"doc_id": None, "text": texts[0]})

    docs_df = with_conflicting_columns(
        documents(spark, records), "origin passages n_words copy_of"
    )
    actual = collect_records(remove_repeated_passages(docs_df, window, anchor))
    expected = brute_force.remove_repeated_spans(records[:-1], window) | {
        (None, texts[0]): brute_force.split_words(texts[0])
    }
    assert len(actual) == len(records)
    for row in actual:
        words, expected_words = (
            brute_force.split_words(row["text"]),
            expected[row["doc_id"], row["text"] or ""],
        )
        removed_indices = {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        }
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected_words
        assert (row["kept_text"], row["n_words"], row["n_removed"]) == (
            " ".join(expected_words),
            len(words),
            len(removed_indices),
        )
        assert row["origin"] == row["a.b`c"] == "own"


def test_query_matches_reference_sql_and_shuffles_texts_once(
    spark, larger_tables, capsys
):
    result_df = repeated_passages(spark, larger_tables)
    assert_same_rows(
        collect_records(result_df), run_sql(larger_tables, sql.REPEATED_PASSAGES)
    )
    result_df.explain()
    final_plan_lines = capsys.readouterr().out.split("Initial Plan")[0].splitlines()
    assert (
        sum(
            "REPARTITION_BY_NUM" in line and "Reused" not in line
            for line in final_plan_lines
        )
        == 1
    )
