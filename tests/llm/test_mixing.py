"""Test apportionment against sequential seat allocation, and source mixes against their targets."""

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from xxhash import xxh64_intdigest

from lockstep.llm.mixing import Mixture, apportion, mix_sources, plan_mix
from lockstep.llm.queries import source_mix
from lockstep.operators.skew import MAX_GROUP_ROWS
from tests.brute_force import group_rows
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    write_corpus,
    make_doc_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_records, values

DOC_COUNTS_BY_SOURCE = {"Z": 150, "a": 1, "b": 2, "c": 40, "é": 12, "😀": 30, None: 25}
RECORDS = [
    {
        "doc_id": 1000 * source_idx + doc_idx,
        "text": generate_text(doc_idx, 20 + doc_idx * 7 % 90),
        "source": source,
    }
    for source_idx, (source, count) in enumerate(DOC_COUNTS_BY_SOURCE.items(), 1)
    for doc_idx in range(count)
]
RECORDS += [
    *RECORDS[:5],
    *make_doc_records(EDGE_CASE_TEXTS, source="Z"),
    *make_doc_records([None], source="blank"),
    {"text": "no id"},
]


@pytest.mark.parametrize("sliced", [False, True])
def test_apportion_allocates_seats_by_highest_quotient(spark, sliced):
    rng, rows, expected = Random(1), [], []
    for election in range(60):
        votes = {
            party: rng.choice([0, 1, 3, 3, 9, rng.randrange(10_000)])
            for party in range(rng.randint(1, 9))
        }
        votes[0] += 1
        seats = rng.choice([0, 1, 2, 7, 100, 333])
        rows += [(election, party, count, seats) for party, count in votes.items()]
        expected += [
            (election, *allocation)
            for allocation in brute_force.allocate_by_highest_quotient(
                votes, seats
            ).items()
        ]
    parties_df = spark.createDataFrame(
        rows, "election int, party int, votes long, seats long"
    )
    result_df = apportion(parties_df, "votes", "seats", ["election"], "party", sliced)
    assert values(result_df, "election", "party", "quota") == expected


def test_sources_meet_capped_targets_in_whole_blocks(spark, stored_steps, capsys):
    mixture = Mixture(
        weights=(1, 2, 3), block_words=16, min_blocks=1, shard_documents=20
    )
    docs_df = with_conflicting_columns(
        documents(spark, RECORDS), "size shard lot place ring target"
    )
    plan_df = plan_mix(docs_df, mixture)
    rows = collect_records(plan_df)
    assert len(rows) == len(RECORDS)
    assert all(
        row["size"] == len(brute_force.split_words(row["text"]))
        and row["shard"] == "own"
        for row in rows
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in rows)

    rows_by_source = group_rows(rows, lambda row: row["source"])
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], cycle((1, 2, 3))))
    targets = brute_force.capped_targets(sizes, weights, 3)
    assert (
        0
        < sum(targets[source] == 3 * sizes[source] > 0 for source in sizes)
        < len(sizes)
    )
    for source, source_rows in rows_by_source.items():
        n_sampled = sum(row["taken"] for row in source_rows)
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert abs(n_sampled - targets[source]) <= 16
        assert n_sampled % 16 == 0 or targets[source] > 3 * sizes[source] - 32

    assert values(
        plan_mix(docs_df.repartition(7), mixture), "doc_id", "taken"
    ) == values(plan_df, "doc_id", "taken")
    for df in [*stored_steps, plan_df]:
        df.explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_large_source_shard_count_does_not_exceed_documents_per_shard(
    spark, stored_steps
):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'large' AS source"
    )
    plan_df = plan_mix(docs_df, Mixture(scale=2, shard_documents=1))
    shards_df = next(df for df in stored_steps if "shard_size" in df.columns)
    assert shards_df.count() == 100
    assert values(plan_df, "doc_id", "taken") == [
        (doc_id, 4) for doc_id in range(10_000)
    ]


@pytest.mark.parametrize(
    "weights", [(0.1, 0.7, 0, 0.3), {"hot": 1, "site 7": 0.2, None: 3}]
)
def test_sliced_ranking_of_many_sources_matches_unsliced(
    spark, settings, stored_steps, capsys, weights
):
    source_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 100 > 1 THEN concat('site ', id) END"
    )
    docs_df = spark.range(24_000).selectExpr(
        "id AS doc_id", "repeat('word ', id % 11) AS text", f"{source_expr} AS source"
    )
    mixture = Mixture(weights, max_epochs=2, scale=1.5)
    with settings({MAX_GROUP_ROWS: "1000"}):
        sliced_df = plan_mix(docs_df, mixture)
    for df in stored_steps:
        df.explain()
    window_keys = re.findall(
        r"windowspecdefinition\(mix#\d+, (\w+)", capsys.readouterr().out
    )
    assert set(window_keys) == {"_slice"}
    assert values(sliced_df, "doc_id", "target", "taken") == values(
        plan_mix(docs_df, mixture), "doc_id", "target", "taken"
    )


def test_mix_samples_whole_documents_in_proportion_to_source_weights(spark):
    def collect_mix(seed):
        mixture = Mixture(weights={"Z": 1, "c": 3, None: 1}, scale=0.5, seed=seed)
        return collect_records(mix_sources(docs_df, mixture))

    docs_df = with_conflicting_columns(documents(spark, RECORDS[:260]), "taken copy")
    rows, word_counts = collect_mix(0), Counter()
    for row in rows:
        word_counts[row["source"]] += len(row["text"].split())
    words_per_weight = sum(len(record["text"].split()) for record in RECORDS[:260]) / 10
    assert word_counts == pytest.approx(
        {"Z": words_per_weight, "c": 3 * words_per_weight, None: words_per_weight},
        abs=110,
    )
    assert list(rows[0]) == docs_df.columns and rows[0]["taken"] == "own"
    assert {row["text"] for row in rows} <= {record["text"] for record in RECORDS}
    assert {row["doc_id"] for row in collect_mix(1)} != {row["doc_id"] for row in rows}


def test_query_matches_circular_sampling_of_each_source(spark, tmp_path):
    def spark_xxhash64(*args):
        """Replicate Spark's xxhash64: start with seed 42, seed each hash with the previous one and skip nulls."""
        seed = 42
        for arg in (arg for arg in args if arg is not None):
            seed = xxh64_intdigest(
                arg.encode() if isinstance(arg, str) else arg.to_bytes(8, "little"),
                seed,
            )
        return seed - (seed >> 63 << 64)

    records = [record | {"doc_id": doc_id} for doc_id, record in enumerate(RECORDS)]
    word_doc_ids = {}
    for source, source_rows in group_rows(
        records, lambda row: row.get("source")
    ).items():
        source_rows = sorted(
            source_rows, key=lambda row: spark_xxhash64(0, row["doc_id"], row["text"])
        )
        word_doc_ids[source] = [
            row["doc_id"]
            for row in source_rows
            for _ in brute_force.split_words(row["text"])
        ]
    sources = [*sorted(word_doc_ids.keys() - {None}), None]
    sizes = {source: len(word_doc_ids[source]) for source in sources}
    targets = brute_force.capped_targets(sizes, dict(zip(sources, cycle((1, 2, 3)))), 3)
    # A mix this small uses one-word blocks and one shard per source.
    votes = {
        source_idx: Fraction(targets[source])
        for source_idx, source in enumerate(sources)
    }
    quotas = brute_force.allocate_by_highest_quotient(
        votes, sum(map(round, targets.values()))
    )
    sampled_counts = Counter(
        word_doc_ids[source][(spark_xxhash64(0, source, 0) + offset) % sizes[source]]
        for source_idx, source in enumerate(sources)
        for offset in range(min(quotas[source_idx], 3 * sizes[source]))
    )
    actual = values(
        source_mix(spark, write_corpus(tmp_path, records)), "doc_id", "taken"
    )
    assert actual == [
        (doc_id, sampled_counts[doc_id]) for doc_id in range(len(records))
    ]
