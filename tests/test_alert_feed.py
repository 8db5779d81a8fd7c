"""Tests for the alert feed and the party lists it is built from."""

import re

import pytest

from lockstep.analytics.markets import build_alert_feed
from lockstep.operators import sparse_join
from lockstep.operators.coordination import STAT_COLUMNS, coordinated_parties
from lockstep.operators.typed_trades import typed_fi_trades, typed_us_trades
from lockstep.options import FlagOptions
from tests.builders import fi_trade, us_trade
from tests.support import assert_same_rows, make_df, collect_records, values


def build_feed(spark, us_trades, fi_trades=()):
    return build_alert_feed(
        typed_us_trades(make_df(spark, "us_trades", us_trades)),
        typed_fi_trades(make_df(spark, "fi_trades", fi_trades)),
    )


def test_each_market_is_joined_once_without_shuffling_by_party(
    spark, settings, stored_steps, plan_of
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feed = build_feed(
            spark, [us_trade("a"), us_trade("b")], [fi_trade("Eva"), fi_trade("Bo")]
        )
        # Skip the first step, which deduplicates the FI register.
        plans = "".join(map(plan_of, [*stored_steps[1:], feed]))
    assert plans.count("Join ") == 2
    assert not re.search(r"hashpartitioning\(.*party#", plans)


def test_amounts_are_summed_only_for_candidate_groups(spark, stored_steps, plan_of):
    feed = build_feed(
        spark, [us_trade("a"), us_trade("b")], [fi_trade("Eva"), fi_trade("Bo")]
    )
    assert "sum(" not in "".join(map(plan_of, stored_steps))
    assert "any_value(" not in plan_of(feed)


def test_amounts_include_duplicates_and_ignore_nulls_for_any_group_size(
    spark, group_size
):
    duplicate = us_trade("a", row_id=1, price="10", shares="3")
    us_trades = [
        duplicate,
        duplicate,
        us_trade("b", price="10.01", shares=None),
        us_trade("c", price=None),
    ]
    us_trades += [us_trade(buyer, issuer=None) for buyer in "ab"]
    assert values(
        build_feed(spark, us_trades),
        "parties",
        "trades",
        "min_price",
        "max_price",
        "amount",
    ) == [(["A", "B", "C"], 4, 10, 10.01, 60)]


def test_non_candidate_groups_are_filtered_out_before_shuffle_join(
    spark, settings, calls_of
):
    trades = [us_trade("a", issuer=f"issuer {i // 2}") for i in range(200)]
    lookup_calls = calls_of(sparse_join, "lookup")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "256"}):
        feed = build_feed(spark, [*trades, us_trade("b", issuer="issuer 7")])
        assert values(feed, "issuer", "parties", "trades") == [
            ("issuer 7", ["A", "B"], 3)
        ]
        assert lookup_calls[0].count() < 10


def test_handles_null_keys_missing_party_names_and_duplicate_rows(spark):
    us_trades = [
        us_trade(None, row_id=1),
        us_trade(None, row_id=1),
        us_trade("é", shares=None),
        us_trade(" ", price=None),
    ]
    us_trades += [
        us_trade(buyer, **{null_column: None})
        for buyer in "ab"
        for null_column in ("issuer", "filing_date", "code")
    ]
    fi_trades = [fi_trade(buyer, volume="2") for buyer in ("Eva", "Eva", None)]
    fi_trades += [
        fi_trade(buyer, **{null_column: None})
        for buyer in "ab"
        for null_column in ("issuer", "currency", "isin")
    ]
    assert values(
        build_feed(spark, us_trades, fi_trades), "market", "parties", "trades", "amount"
    ) == [
        ("fi", ["", "EVA"], 2, 200),
        ("us", ["", "NAN", "É"], 4, 2000),
    ]


@pytest.mark.parametrize(
    ("min_parties", "also_passing"), [(1, {"alone", "pair"}), (2, {"pair"}), (3, set())]
)
def test_exploded_party_lists_match_per_party_rows(
    spark, group_size, min_parties, also_passing
):
    groups = {
        "alone": [("a", 5.0), ("a", 5.0), (None, 5.0)],
        "pair": [("a", 5.0), ("b", 5.01), ("a", 5.0)],
        "nobody": [(None, 5.0)] * 3,
        "unpriced": [("a", None), ("b", None), ("c", None)],
        "high median": [("c", 1000.0), ("b", 1003.005), ("a", 1003.005), ("d", None)],
        "low median": [("a", 1000.0), ("b", 1000.0), ("c", 1003.005)],
        None: [("a", 5.0), ("b", 5.0), ("c", 5.0)],
    }
    rows = [(issuer, *trade) for issuer, trades in groups.items() for trade in trades]
    trades = spark.createDataFrame(
        rows, "issuer string, party string, price double"
    ).coalesce(2)
    party_rows_df, party_lists_df = (
        coordinated_parties(
            trades,
            ["issuer"],
            "us",
            FlagOptions(min_parties=min_parties),
            listed=as_list,
        )
        for as_list in (False, True)
    )
    actual = collect_records(
        party_lists_df.selectExpr(
            "issuer", *STAT_COLUMNS, "explode(party_list) AS party"
        )
    )
    assert_same_rows(
        actual, collect_records(party_rows_df.select("issuer", *STAT_COLUMNS, "party"))
    )
    assert {row["issuer"] for row in actual} == {"high median", *also_passing}
