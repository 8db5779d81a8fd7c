"""Test the distributed algorithms against brute-force references on worst-case inputs."""

import statistics
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lockstep.analytics.networks import (
    compute_party_influence,
    build_party_pairs,
    find_party_rings,
)
from lockstep.analytics.price_bands import find_tight_subgroups
from lockstep.analytics.timelines import build_flag_history
from lockstep.operators.coordination import group_price_stats
from lockstep.operators.graphs import connected_components
from lockstep.operators.similarity import find_similar_names
from lockstep.operators.typed_trades import typed_us_trades
from lockstep.queries.catalog import QUERIES
from lockstep.sources.workspace import checkpointed
from tests.brute_force import group_rows
from tests.builders import us_trade
from tests.support import LANDED_AT, SQL, make_df, collect_records, run_sql, values


def table(spark, columns, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns.split(), row, strict=True)) for row in rows]
        )
    )


def make_members_df(spark, groups):
    rows = [
        ("issuer", group_id, party)
        for group_id, group in enumerate(groups)
        for party in group
    ]
    return table(spark, "issuer filing_day party", rows)


def assert_page_rank(actual, edges):
    party_index = {row["party"]: i for i, row in enumerate(actual)}
    assert set(party_index) == {party for src, dst, _ in edges for party in (src, dst)}
    weights = np.zeros((len(party_index), len(party_index)))
    for src, dst, weight in edges:
        weights[party_index[src], party_index[dst]] += weight
    weights += weights.T
    coefficients = np.eye(len(party_index)) - 0.85 * weights / weights.sum(0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(party_index), 0.15 / len(party_index))
    )
    assert [row["score"] for row in actual] == pytest.approx(expected_scores, rel=0.001)
    assert sum(row["score"] for row in actual) == pytest.approx(1, abs=1e-9)
    assert [row["strength"] for row in actual] == weights.sum(0).tolist()
    assert [row["partners"] for row in actual] == (weights > 0).sum(0).tolist()


def test_medians_and_distinct_counts_are_exact(spark, group_size):
    rng = Random(1)
    sizes = [*range(12), 900, 901]
    groups = {
        size: [rng.choice([rng.uniform(-5, 5), 1.5, 1.5]) for _ in range(size)]
        for size in sizes
    }
    df = table(
        spark,
        "key value",
        [(key, value) for key, group in groups.items() for value in [*group, None]],
    )
    actual = group_price_stats(
        df.selectExpr("key", "value AS price", "string(value) AS party"), ["key"]
    )
    expected = [
        (key, statistics.median(group or [None]), len(group) + 1, len(set(group)))
        for key, group in groups.items()
    ]
    assert values(actual, "key", "median_price", "trades", "parties") == expected


def test_price_band_boundaries_match_floating_point_subtraction(spark, group_size):
    rng = Random(2)
    trades = []
    for group_id in range(300):
        low = rng.choice(
            [-100, -0.02, 0, 1, 5, 100, round(rng.uniform(-0.04, 0.04), 4)]
        )
        boundary = low + max(0.02, 0.003 * abs(low))
        boundary_prices = [
            round(boundary, 6),
            boundary,
            np.nextafter(boundary, 999),
            np.nextafter(boundary, -999),
            boundary + 1e-18,
            boundary + 2e-18,
        ]
        prices = [
            low,
            500,
            *rng.choices(boundary_prices, k=3),
            *(low + rng.randrange(9) / 100 for _ in range(group_id % 6)),
        ]
        trades += [
            (str(group_id), rng.choice("ABCDE"), float(price)) for price in prices
        ]

    expected = []
    for issuer, buys in group_rows(trades, lambda trade: trade[0]).items():
        bands = [
            [
                (party, price)
                for _, party, price in buys
                if 0 <= price - low <= max(0.02, 0.003 * abs(low))
            ]
            for low in sorted({price for *_, price in buys})
        ]
        parties, prices = zip(
            *max(bands, key=lambda band: len(dict(band))), strict=True
        )
        if len(set(parties)) > 1:
            expected.append(
                (issuer, min(prices), max(prices), len(set(parties)), len(prices))
            )

    trades_df = make_df(
        spark,
        "us_trades",
        [
            us_trade(party, "P", repr(price), issuer=issuer)
            for issuer, party, price in trades
        ],
    )
    actual = find_tight_subgroups(typed_us_trades(trades_df))
    assert values(
        actual, "issuer", "low_price", "high_price", "parties", "trades"
    ) == sorted(expected)


def test_median_changes_across_loads_can_flag_and_unflag_group(spark, group_size):
    prices_by_load_day = {
        12: ["100", "100", "100.3005"],
        13: ["100.3005"] * 2,
        14: ["100"] * 2,
        15: ["100.3005"] * 2,
    }
    rows = [
        us_trade(f"party {i}", price=price, loaded_at=LANDED_AT.replace(day=day))
        for day, prices in prices_by_load_day.items()
        for i, price in enumerate(prices)
    ]
    history = build_flag_history(typed_us_trades(make_df(spark, "us_trades", rows)))
    assert values(history, "day(flagged_from)", "day(withdrawn_on)") == [
        (13, 14),
        (15, None),
    ]


def test_connected_components_on_long_chain_star_and_pairs(spark, group_size):
    edges = [(f"chain {i:04}", f"chain {i + 1:04}") for i in range(2000)]
    edges += [("star hub", f"star {leaf}") for leaf in range(1000)]
    edges += [(f"pair{i} a", f"pair{i} b") for i in range(50)] * 2 + [
        ("loop a", "loop a")
    ]
    actual = collect_records(
        connected_components(table(spark, "node neighbour", edges))
    )
    assert len(actual) == 2001 + 1001 + 100 + 1
    assert len({row["component"] for row in actual}) == 53
    assert all(row["node"].split()[0] == row["component"].split()[0] for row in actual)


def test_influence_on_stars_chains_and_cliques(spark, group_size):
    groups = [["hub", f"ray {leaf}"] for leaf in range(4)] + [
        [f"link {i}", f"link {i + 1}"] for i in range(9)
    ]
    groups += [list("abcdef"), list("abc"), list("cdefg"), ["g", "link 0"]]
    edges = [(*pair, 1) for group in groups for pair in combinations(group, 2)]
    assert_page_rank(
        collect_records(
            compute_party_influence(make_members_df(spark, [*groups, ["alone"]]))
        ),
        edges,
    )


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_influence_query_matches_page_rank_of_party_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql(data_dir, SQL["us_party_pairs"])
    edges = [
        (pair["party_a"], pair["party_b"], pair["shared_groups"]) for pair in pairs
    ]
    assert_page_rank(
        collect_records(QUERIES["us_party_influence"](spark, data_dir)), edges
    )


def test_rings_avoid_pairwise_expansion_of_large_group(spark):
    large_group = [f"party {i}" for i in range(100_000)]
    singleton_groups = [[party] for party in large_group]
    rings = find_party_rings(
        make_members_df(
            spark,
            [
                large_group,
                large_group[:2],
                [*large_group[1:3], "outsider"],
                *singleton_groups,
            ],
        )
    )
    assert values(rings, "party", "links") == [
        ("party 0", 1),
        ("party 1", 2),
        ("party 2", 1),
    ]
    assert set(values(rings, "ring")) == {"party 0"}


def test_rings_avoid_pairwise_expansion_of_recurring_large_group(spark):
    large_group = [f"party {i}" for i in range(100_000)]
    rings = find_party_rings(
        make_members_df(
            spark,
            [[*large_group, "guest"], [*large_group, "guest", "once"], large_group],
        )
    )
    assert values(rings.drop("party").distinct(), "ring", "ring_size", "links") == [
        ("guest", 100_001, 100_000)
    ]


def test_avoids_pairwise_expansion_when_each_party_has_distinct_group_memberships(
    spark,
):
    large_group = [f"party {i}" for i in range(100_000)]
    buyers = checkpointed(
        make_members_df(
            spark,
            [large_group, large_group, *([party, "broker"] for party in large_group)],
        )
    )
    rings = find_party_rings(buyers).groupBy("ring", "ring_size", "links").count()
    assert values(rings, *rings.columns) == [("party 0", 100_000, 99_999, 100_000)]
    influence = compute_party_influence(buyers).groupBy("partners", "strength").count()
    assert values(influence, *influence.columns) == [
        (100_000, 100_000, 1),
        (100_000, 199_999, 100_000),
    ]


def test_link_counts_are_consistent_across_small_and_large_groups(spark):
    rng = Random(5)
    parties = [f"party {i:02}" for i in range(60)]
    groups = [
        rng.sample(parties[start : start + 12], rng.randint(2, 7))
        for start in rng.choices(range(48), k=45)
    ]
    groups += [
        ["twin a", "twin b", *parties[:3]],
        ["twin a", "twin b", *parties[-3:]],
        ["twin a", parties[0]],
    ]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    buyers = make_members_df(spark, groups)
    assert_page_rank(
        collect_records(compute_party_influence(buyers, small_group=4)),
        [(*pair, n) for pair, n in pair_counts.items()],
    )

    edges = [pair for pair, count in pair_counts.items() if count >= 2]
    rings = {party: {party} for party in parties + ["twin a", "twin b"]}
    for src, dst in edges:
        rings |= dict.fromkeys(rings[src] | rings[dst], rings[src] | rings[dst])
    degrees = Counter(party for pair in edges for party in pair)
    expected = sorted(
        (party, min(rings[party]), len(rings[party]), count)
        for party, count in degrees.items()
    )
    assert (
        values(
            find_party_rings(buyers, small_group=4),
            "party",
            "ring",
            "ring_size",
            "links",
        )
        == expected
    )


def test_group_exceeding_tile_size_emits_each_pair_once(spark):
    pairs = build_party_pairs(
        make_members_df(spark, [[f"party {i}" for i in range(600)]])
    )
    assert values(pairs, "count(*)", "max(shared_groups)") == [(600 * 599 // 2, 1)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_names_match_brute_force_jaccard(spark, threshold):
    rng = Random(3)
    names = {"", "ab", "aaa", "aaaa", "aaab", "abab", "baba"}
    for length in [*range(3, 30), *range(75, 135, 4), 400]:
        name = "".join(rng.choices("abcdefghijklmn😀 ", k=length))
        for _ in range(5):
            offset = rng.randrange(length)
            names |= {
                name + " FUND",
                name[: length - offset // 4],
                name[:offset] + "x" + name[offset:],
            }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
    }
    scored_pairs = [
        (
            name_a,
            name_b,
            len(trigrams[name_a] & trigrams[name_b])
            / (len(trigrams[name_a] | trigrams[name_b]) or 1),
        )
        for name_a, name_b in combinations(sorted(names), 2)
    ]
    actual = find_similar_names(
        table(spark, "name", [(name,) for name in names]), threshold
    )
    assert values(actual, "name_a", "name_b", "similarity") == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]
