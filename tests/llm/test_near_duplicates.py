"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lockstep.llm import near_duplicates, sql
from lockstep.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    compute_parity_sketch,
)
from lockstep.llm.queries import near_duplicate_documents
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_records, run_sql, values


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    words = [f"w{i}" for i in range(6)]
    texts = pa.array([" ".join(words[:4]), " ".join(words[1:])])
    match_rates = []
    for seed in range(300):
        hasher = MinMaxHash(shingle_words=1, seed=seed)
        signature_a, signature_b = hasher.signatures(hasher.shingle_sets(texts))
        match_rates.append((signature_a == signature_b).reshape(2, -1).mean(axis=0))
    assert np.mean(match_rates) == pytest.approx(3 / 6, abs=0.01)
    # An estimate from two independent MinHash values would have a variance of 1/8.
    assert np.var(match_rates) < 0.11


def test_parity_sketch_never_overestimates_symmetric_difference():
    shingles = np.random.default_rng(1).integers(0, 2**63, 600).astype(np.uint64)
    for shift in range(0, 300, 7):
        sketch_a, sketch_b = (
            np.frombuffer(compute_parity_sketch(shingles[start:][:300]), np.uint8)
            for start in (0, shift)
        )
        assert np.bitwise_count(sketch_a ^ sketch_b).sum() <= 2 * shift


def test_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = Random(1)
    base_text = generate_text(0, 150)
    long_text = generate_text(1, 30_000)
    cluster = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(150)
    ]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 200, 5)
    ]
    # A Jaccard similarity of 17/20 exactly meets the threshold; 16/19 falls just below it.
    boundary_texts = [
        " ".join(generate_text(seed).split()[:size])
        for seed, sizes in ((3, (21, 24)), (4, (20, 23)))
        for size in sizes
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_words(long_text, 7, 20_000),
        base_text.upper(),
        "a b",
        "A\nb",
    ]
    rng.shuffle(texts)
    records = make_doc_records(texts) + make_doc_records(texts)[:20]

    docs_df = with_conflicting_columns(
        documents(spark, records), "bucket digest component_id kept n_shingles"
    )
    groups_df = find_near_duplicate_groups(
        docs_df, MinMaxHash(similarity=0.85, tile_rows=16)
    )
    assert_same_rows(
        collect_records(groups_df), brute_force.near_duplicate_groups(records, 85)
    )


def test_comparisons_scale_linearly_for_large_groups_and_templated_texts(
    spark, calls_of
):
    near_duplicate_texts = [f"{generate_text(0)} {i}" for i in range(600)]
    templated_texts = [
        f"{generate_text(1)} {generate_text(seed, 25)}" for seed in range(2, 602)
    ]
    verification_inputs = calls_of(near_duplicates, "_confirmed")
    pairing_inputs = calls_of(near_duplicates, "_first_pairs")
    groups_df = find_near_duplicate_groups(
        documents(spark, make_doc_records(near_duplicate_texts + templated_texts)),
        MinMaxHash(tile_rows=32),
    )
    assert values(groups_df.filter("kept"), "doc_id") == [0, *range(600, 1200)]
    assert sum(pairs_df.count() for pairs_df in verification_inputs) <= 2 * 600
    assert pairing_inputs[0].filter("doc_id >= 600 AND members > 32").isEmpty()


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    records = (
        make_doc_records(
            [
                generate_text(0),
                replace_words(generate_text(0), 0),
                generate_text(1),
                None,
                None,
            ]
        )
        * 2
    )
    records += [
        {"doc_id": None, "text": generate_text(0)},
        {"doc_id": 2, "text": generate_text(2)},
        {"doc_id": 7, "text": generate_text(2)},
    ]
    docs_df = with_conflicting_columns(documents(spark, records), "copy kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "copy") == [
        (doc_id, "own") for doc_id in (None, 0, 2, 2, 3, 4)
    ]


def test_query_matches_reference_sql(spark, larger_tables):
    expected = run_sql(larger_tables, sql.NEAR_DUPLICATE_DOCUMENTS)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_records(near_duplicate_documents(spark, larger_tables)), expected
    )
