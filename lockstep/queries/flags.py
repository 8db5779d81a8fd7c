"""Queries that parse and flag the trade tables of both markets."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics.groups import (
    FI_GROUP_KEYS,
    US_GROUP_KEYS,
    evaluate_fi_groups,
    evaluate_us_buy_groups,
)
from lockstep.functions.dates import period_label
from lockstep.operators.coordination import STAT_COLUMNS
from lockstep.operators.flagging import (
    flag_fi,
    flag_fi_directional,
    flag_us,
    flag_us_directional,
)
from lockstep.operators.revisions import count_revisions
from lockstep.options import FlagOptions
from lockstep.plans.flagging import FlagPaths, flag_markets, save_flagged
from lockstep.queries.inputs import read_typed_fi_trades, read_typed_us_trades
from lockstep.sources.csv_folders import write_trades_csv
from lockstep.sources.tables import read_table, write_table
from lockstep.sources.workspace import make_staging_path


def us_flag_buys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag US trades for each issuer and filing day on which several insiders bought at nearly the same price."""
    return _write_flagged(flag_us(_trades(spark, data_dir, "us")), output)


def us_flag_by_trade_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag US buys by trade day, to detect buys made together but filed on different days."""
    return _write_flagged(
        flag_us(_trades(spark, data_dir, "us"), FlagOptions(by="transaction")), output
    )


def us_flag_directional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag coordinated US buying and coordinated US selling independently."""
    return _write_flagged(flag_us_directional(_trades(spark, data_dir, "us")), output)


def fi_flag_buys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the register to one row per current buy, and flag coordinated buying."""
    return _write_flagged(flag_fi(_trades(spark, data_dir, "fi")), output)


def fi_flag_with_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag Swedish buys by transaction day, including superseded publications and ignoring status priority."""
    options = FlagOptions(by="transaction", keep_history=True, prefer_revised=False)
    return _write_flagged(flag_fi(_trades(spark, data_dir, "fi"), options), output)


def fi_flag_directional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag coordinated Swedish buying and selling independently, keeping every register row."""
    return _write_flagged(flag_fi_directional(_trades(spark, data_dir, "fi")), output)


def flag_both_markets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both trade tables as CSV folders, flag them in place, and report the row counts."""
    output = output or make_staging_path(spark, "flagging")
    paths_by_market = {
        market: FlagPaths(f"{output}/{market}", in_place=True)
        for market in ("us", "fi")
    }
    export_metrics = {
        market: write_trades_csv(_trades(spark, data_dir, market), paths.source)
        for market, paths in paths_by_market.items()
    }
    values_sql = ", ".join(
        f"('{market}', {export_metrics[market]['rows_written']}L, {summary.rows_written}L, {summary.coordinated_rows}L)"
        for market, summary in flag_markets(spark, paths_by_market).items()
    )
    return spark.sql(
        f"VALUES {values_sql} AS report(market, rows_in, rows_out, coordinated_rows)"
    )


def us_typed_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw US trades into a typed table, partitioned by filing month."""
    typed_trades = read_typed_us_trades(spark, data_dir).selectExpr(
        "row_id",
        "party",
        "issuer",
        "trade_day",
        "filing_day",
        "price",
        "shares",
        "amount",
        "side",
    )
    return write_table(
        typed_trades,
        f"{output or make_staging_path(spark, 'us-typed')}/trades",
        filing_month=period_label("filing_day"),
    )


def fi_typed_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw bilingual register rows into a typed table, partitioned by publication month."""
    typed_trades = read_typed_fi_trades(spark, data_dir).selectExpr(
        "row_id",
        "party",
        "issuer",
        "currency",
        "isin",
        "pub_day",
        "tx_day",
        "price",
        "volume",
        "is_buy",
        "is_sell",
    )
    return write_table(
        typed_trades,
        f"{output or make_staging_path(spark, 'fi-typed')}/trades",
        pub_month=period_label("pub_day"),
    )


def fi_dedupe_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the register's buys to one row per trade, with the number of copies of each."""
    return count_revisions(read_typed_fi_trades(spark, data_dir)).selectExpr(
        "row_id",
        "issuer",
        "party",
        "pub_day",
        "price",
        "volume",
        "status",
        "status_rank",
        "copies",
    )


def us_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics and the pass/fail reason for US buys, grouped by issuer and day."""
    return evaluate_us_buy_groups(read_typed_us_trades(spark, data_dir)).selectExpr(
        *US_GROUP_KEYS, *STAT_COLUMNS
    )


def fi_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics and the pass/fail reason for each Swedish buy and sell group."""
    return evaluate_fi_groups(read_typed_fi_trades(spark, data_dir)).selectExpr(
        "side", *FI_GROUP_KEYS, *STAT_COLUMNS
    )


def _trades(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return read_table(spark, data_dir, f"{market}_trades").drop("loaded_at")


def _write_flagged(flagged_trades: DataFrame, output: str | None) -> DataFrame:
    return save_flagged(
        flagged_trades,
        f"{output or make_staging_path(flagged_trades.sparkSession, 'flagging')}/flagged",
    )
