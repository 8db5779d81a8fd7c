"""Test bottom-k sketches against exact shingle sets."""

import re
from random import Random
from statistics import fmean

import pytest
import xxhash

from lockstep.llm.fingerprints import (
    BottomK,
    fingerprint_to_sketch,
    compare_sketches,
    fingerprint_texts,
    merge_sketches,
)
from lockstep.llm.ordering import with_next_values
from tests.llm.brute_force import split_words
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, values


def all_hashes(text):
    """Return all shingle hashes. Spark hashes an array by seeding each element's hash with the previous one, initially 42."""
    words = split_words((text or "").lower())
    hashes = set()
    for start in range(max(len(words) - 4, bool(words))):
        seed = 42
        for word in words[start : start + 5]:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        hashes.add(seed >> 1)
    return hashes


def compare_pairs(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "id int, text string, other_text string",
    )
    df = compare_sketches(
        fingerprint_texts(fingerprint_texts(df), prefix="other_"), ["other"]
    )
    return [
        row[1:] for row in values(df, "id", "near_other", "within_other", "n_shingles")
    ]


@pytest.mark.parametrize("part_shingles", [1, 7, 1024])
def test_sketch_contains_smallest_hashes_regardless_of_chunk_size(spark, part_shingles):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(size, size)
            for size in (4, 5, 6, 131, 132, 133, 1028, 1029, 6000)
        ),
    ] * 2
    docs_df = with_conflicting_columns(
        documents(spark, make_doc_records(texts)),
        "sketch words part so_far sampled start",
    )
    sketches_df = fingerprint_texts(docs_df, BottomK(part_shingles=part_shingles))
    rows = collect_records(
        sketches_df.selectExpr("*", f"{fingerprint_to_sketch('fingerprint')} AS reread")
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["sketch"] == row["reread"] == sorted(all_hashes(row["text"]))[:128]
        assert (
            row["fingerprint"] == "".join(f"{value:016x}" for value in row["sketch"])
            and row["words"] == "own"
        )


def test_estimates_are_exact_for_short_texts_and_defined_for_empty_texts(spark):
    text = " ".join("abcdefghijklmn")
    pairs = [
        (text, text.upper()),
        (text, text[:17]),
        (text[:17], text),
        (None, " "),
        (None, text),
        (text, None),
    ]
    expected = [
        (1, 1, 10),
        (0.5, 0.5, 10),
        (0.5, 1, 5),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 10),
        (0, None, 1),
    ]
    assert (
        compare_pairs(spark, [*pairs, ("tiny", generate_text(0, 30_000))]) == expected
    )


def test_estimates_for_long_texts_are_accurate_and_unbiased(spark):
    rng, pairs, exact = Random(1), [], []
    for seed in range(150):
        words = generate_text(seed, 2000).split()
        pairs.append(
            (
                " ".join(words[: rng.randint(800, 1600)]),
                " ".join(words[rng.randint(0, 1200) :]),
            )
        )
        left, right = map(all_hashes, pairs[-1])
        exact.append(
            (
                len(left & right) / len(left | right),
                len(left & right) / len(left),
                len(left),
            )
        )
    errors = [
        (a[0] - b[0], a[1] - b[1], a[2] / b[2] - 1)
        for a, b in zip(compare_pairs(spark, pairs), exact, strict=True)
    ]
    for metric_errors, max_rmse in zip(zip(*errors), (0.045, 0.05, 0.11), strict=True):
        assert (
            abs(fmean(metric_errors)) < max_rmse / 4
            and fmean(error**2 for error in metric_errors) < max_rmse**2
        )


def test_merged_sketches_match_sketch_of_union(spark):
    records = [
        {"text": generate_text(seed % 50, 60), "source": ("hot", "hot", None)[seed % 3]}
        for seed in range(90)
    ]
    records += [
        {"text": "few words", "source": "small"},
        {"text": None, "source": "small"},
        {"source": "blank"},
    ]
    merged_df = merge_sketches(
        fingerprint_texts(
            documents(spark, records).withColumnRenamed("source", "hash")
        ),
        ["hash"],
    )
    rows_by_source = {row["hash"]: row for row in collect_records(merged_df)}
    assert set(rows_by_source) == {"hot", None, "small", "blank"}
    for source, row in rows_by_source.items():
        union = set().union(
            *(all_hashes(doc.get("text")) for doc in records if doc["source"] == source)
        )
        assert row["sketch"] == sorted(union)[:128] and row[
            "n_shingles"
        ] == pytest.approx(len(union), rel=0.25)


@pytest.mark.parametrize(
    ("size", "spreading"),
    [(128, r"row_number\(\), 128, Partial"), (2000, r"pmod\(hash")],
)
def test_merge_distributes_hot_key_across_tasks_for_any_sketch_size(
    spark, capsys, size, spreading
):
    df = spark.range(5000).selectExpr(
        "if(id > 0, 'hot', NULL) AS source", "array(2 * id, 2 * id + 1) AS sketch"
    )
    merged_df = merge_sketches(df, ["source"], BottomK(size))
    merged_df.explain("formatted")
    assert re.search(spreading, capsys.readouterr().out)
    assert {row["source"]: row["sketch"] for row in collect_records(merged_df)} == {
        None: [0, 1],
        "hot": [*range(2, size + 2)],
    }


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [5],
        [None, None],
        [-(2**63) + 1, 2**63 - 1, 3, 3, 3, None],
        range(0, 9000, 3),
    ],
)
def test_each_row_gets_its_successor_in_descending_order(spark, ids):
    records = [
        {"doc_id": doc_id, "text": f"text {i:04}"} for i, doc_id in enumerate(ids)
    ]
    paired_df = with_next_values(
        with_conflicting_columns(
            documents(spark, records), "home run is_guest next_text"
        ),
        ["text"],
    )
    records.sort(
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, row["text"]),
        reverse=True,
    )
    texts = [row["text"] for row in records]
    expected = [
        (text, next_text, "own") for text, next_text in zip(texts, texts[1:] + texts)
    ]
    assert values(paired_df, "text", "next_text", "run") == sorted(expected)


def test_plan_has_single_shuffle_and_no_python_udfs(spark, sample_tables, capsys):
    paired_df = with_next_values(
        fingerprint_texts(spark.read.parquet(f"{sample_tables}/documents.parquet")),
        ["sketch"],
    )
    compare_sketches(paired_df, ["next"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|SinglePartition|Join", plan
    )
