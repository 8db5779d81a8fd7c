"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from lockstep.operators import coordination, sparse_join
from lockstep.operators.flagging import flag_fi, flag_us
from lockstep.operators.skew import MAX_GROUP_ROWS, transform_by_group_size, lookup
from lockstep.queries.catalog import QUERIES
from lockstep.sources.csv_folders import stage_trades_csv, write_trades_csv
from lockstep.sources.tables import read_table
from tests.builders import us_trade
from tests.support import make_df, values


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_lookup_against_aggregate_uses_skew_join_for_hot_key(skewed, settings, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(skew_join_conf):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
        aggregated_df = (
            joined_df.groupBy("key", "count")
            .agg({"payload": "max"})
            .filter("`max(payload)` > 'ffff'")
        )
        aggregated_df.collect()
        assert "skew=true" in plan_of(aggregated_df)


def test_only_groups_over_row_limit_use_oversized_transform(skewed, settings):
    def make_route_tagger(name):
        return lambda df: df.selectExpr("key = 0 AS is_hot", f"'{name}' AS route")

    with settings(
        {MAX_GROUP_ROWS: "1000", "spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        routed_df = transform_by_group_size(
            skewed,
            ["key"],
            make_route_tagger("ordinary"),
            make_route_tagger("oversized"),
        )
        routed_df = routed_df.groupBy("is_hot", "route").count()
        assert values(routed_df, "is_hot", "route", "count") == [
            (False, "ordinary", 60_000),
            (True, "oversized", 30_000),
        ]


def test_lookup_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup(skewed, skewed.selectExpr("int(key) AS key"), ["key"])


def test_highly_compressed_skewed_group_uses_distributed_median_by_default(
    spark, tmp_path, calls_of
):
    skewed_df = spark.range(0, 500_001, 1, 2).selectExpr(
        "'one' AS issuer", "string(id DIV 999) AS party", "id % 3D AS price"
    )
    skewed_df.write.parquet(str(tmp_path / "hot"))
    assert sum(file.stat().st_size for file in (tmp_path / "hot").iterdir()) < 100_000

    single_task_inputs, distributed_inputs = (
        calls_of(coordination, name)
        for name in ("median_in_one_task", "median_across_tasks")
    )
    stats_df = coordination.group_price_stats(
        spark.read.parquet(str(tmp_path / "hot")), ["issuer"]
    )
    assert values(stats_df, "trades", "parties", "median_price") == [(500_001, 501, 1)]
    assert (single_task_inputs[0].count(), distributed_inputs[0].count()) == (
        0,
        500_001,
    )


def test_flagging_computes_medians_only_for_candidate_groups(spark, calls_of):
    prices = {
        "narrow": ("100", "100.1", "100.2"),
        "wide": ("1", "2", "3"),
        "flat": ("5", "5", "5"),
    }
    trades = [
        us_trade(str(i), "P", price, issuer=issuer)
        for issuer in prices
        for i, price in enumerate(prices[issuer])
    ]
    trades += [
        us_trade("alone", price=price, issuer="single") for price in prices["narrow"]
    ]
    median_inputs = calls_of(coordination, "median_in_one_task")
    flagged_df = flag_us(make_df(spark, "us_trades", trades))
    assert set(values(flagged_df.filter("coordinated"), "issuer")) == {"narrow", "flat"}
    assert set(values(median_inputs[0], "issuer")) == {"narrow"}


def test_us_flagging_avoids_python_udfs_and_window_functions(
    spark, sample_tables, plan_of, stored_steps
):
    flagged_df = flag_us(read_table(spark, sample_tables, "us_trades"))
    plans = "".join(map(plan_of, [*stored_steps, flagged_df]))
    assert not re.search(
        "Python|Window|Cartesian|NestedLoop|SinglePartition|collect_", plans
    )
    pruned_schema = "buyer:string,issuer:string,filing_date:string,price:string,transaction_code:string"
    assert f"ReadSchema: struct<{pruned_schema}>" in plans
    assert plans.count("us_trades.parquet") == 2


@pytest.mark.parametrize(
    ("name", "most_reads", "most_shuffles"),
    [
        ("us_ingest_latest_days", 3, 1),
        ("us_ingest_funnel", 1, 0),
        ("us_ingest_backfill", 1, 0),
        ("us_daily_run_replay", 1, 0),
        ("us_amendment_links", 1, 0),
        ("filings_to_refetch", 1, 0),
        ("stream_us_ingest", 1, 0),
    ],
)
def test_body_column_scans_and_shuffles_are_bounded_without_broadcast_joins(
    spark,
    sample_tables,
    settings,
    stored_steps,
    capsys,
    name,
    most_reads,
    most_shuffles,
):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        for step_df in [QUERIES[name](spark, sample_tables), *stored_steps]:
            # Skip the quarantine step, which only shuffles the few malformed documents into one file.
            if step_df.columns != ["xml_url", "body"]:
                step_df.explain("formatted")
    plans = capsys.readouterr().out
    assert (
        1
        <= len(re.findall(r"\) Scan parquet.*\nOutput .*\bbody#", plans))
        <= most_reads
    )
    assert len(re.findall(r"\) Exchange\nInput .*\bbody#", plans)) <= most_shuffles


def test_single_csv_file_is_staged_into_multiple_partitions_without_shuffle(
    spark, tmp_path, settings, plan_of, stored_steps
):
    source_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "sha2(string(id), 512) AS a", "sha2(string(-id), 512) AS b"
    )
    write_trades_csv(source_df, str(tmp_path / "trades"))
    with settings({"spark.sql.files.minPartitionNum": "4"}):
        staged_df = stage_trades_csv(spark, str(tmp_path / "trades"))
        rows_per_partition = values(
            staged_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert "Exchange" not in plan_of(stored_steps[0])
    assert sum(rows_per_partition) == 100_000 and max(rows_per_partition) < 50_000


def test_trades_outside_coordinated_groups_bypass_shuffle_join(
    spark, settings, calls_of
):
    trades = [us_trade("a", issuer=f"issuer {i}") for i in range(200)] + [
        us_trade("b", issuer="issuer 7")
    ]
    join_inputs = calls_of(sparse_join, "lookup")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "256"}):
        flagged_df = flag_us(make_df(spark, "us_trades", trades))
        expected = [
            (trade["issuer"], trade["issuer"] == "issuer 7") for trade in trades
        ]
        assert values(flagged_df, "issuer", "coordinated") == sorted(expected)
        assert join_inputs[0].count() < 10


def test_register_duplicates_are_dropped_before_shuffle(
    spark, sample_tables, plan_of, stored_steps
):
    flag_fi(read_table(spark, sample_tables, "fi_trades"))
    assert re.search("WindowGroupLimit.*Partial", plan_of(stored_steps[0]))


@pytest.mark.parametrize(
    "name",
    [
        "owner_transactions",
        "footnote_prices",
        "owner_name_classes",
        "register_page_rows",
    ],
)
def test_documents_and_pages_are_parsed_once(spark, sample_tables, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_tables)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("index_filings", "StringStartsWith(line,4)"),
        ("owner_transactions", "EqualTo(status,200)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_tables, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_tables))
