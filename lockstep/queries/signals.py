"""Queries for flag tuning, further signal analysis and reporting."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics import markets, profiles, register, timelines, tuning
from lockstep.analytics.exits import match_sales_to_buys
from lockstep.analytics.price_bands import find_tight_subgroups
from lockstep.functions.dates import period_label
from lockstep.queries.inputs import read_typed_fi_trades, read_typed_us_trades
from lockstep.sources.tables import read_table, write_table
from lockstep.sources.workspace import make_staging_path


def us_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flag counts for each of 48 combinations of price tolerances and minimum party count."""
    return tuning.sweep_tolerances(
        read_typed_us_trades(spark, data_dir),
        (0, 0.01, 0.02, 0.05),
        (0, 0.001, 0.003, 0.01),
        (2, 3, 5),
    )


def us_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each issuer's flags when grouping by filing day versus trade day."""
    return tuning.compare_date_bases(read_typed_us_trades(spark, data_dir))


def us_joint_filing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real coordination from groups flagged only because of a single joint filing or grants."""
    return tuning.check_joint_filings(read_typed_us_trades(spark, data_dir))


def us_price_after_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the flag: compare each group's purchase price with the issuer's price a month later."""
    return tuning.compare_price_after_signal(read_typed_us_trades(spark, data_dir))


def us_buy_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each US purchase to its sales, returning the quantity still held and the timing and price of the sales."""
    return match_sales_to_buys(read_typed_us_trades(spark, data_dir))


def us_tight_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best price band in each group that exceeds the tolerance, to detect coordination masked by outliers."""
    return find_tight_subgroups(read_typed_us_trades(spark, data_dir))


def us_rolling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buys at nearly the same price within a rolling one-week window of filings."""
    return timelines.find_rolling_clusters(read_typed_us_trades(spark, data_dir))


def us_coordination_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each issuer's coordinated buying days into episodes, with a maximum gap of two weeks."""
    return timelines.build_coordination_episodes(read_typed_us_trades(spark, data_dir))


def us_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct when each group was flagged, and when late-arriving rows retracted the flag."""
    return timelines.build_flag_history(read_typed_us_trades(spark, data_dir))


def us_top_issuers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten US issuers by coordinated buying."""
    return profiles.rank_top_issuers(read_typed_us_trades(spark, data_dir))


def us_issuer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each issuer's monthly insider buying and selling, with coordinated portions and running totals."""
    return profiles.compute_issuer_flows(read_typed_us_trades(spark, data_dir))


def us_party_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every US insider: how much they trade, and how often they buy in a coordinated group."""
    return profiles.build_party_profiles(read_typed_us_trades(spark, data_dir))


def fi_history_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Swedish groups whose flag depends on whether superseded publications are included."""
    return register.compute_history_impact(read_typed_fi_trades(spark, data_dir))


def fi_watch_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return coordinated trading alerts for each desk's watched issuers, and write invalid watches to a table."""
    watches = read_table(spark, data_dir, "issuer_watches")
    write_table(
        register.find_invalid_watches(watches),
        f"{output or make_staging_path(spark, 'watches')}/invalid_watches",
    )
    return register.build_watch_alerts(read_typed_fi_trades(spark, data_dir), watches)


def markets_alert_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one feed of all coordinated buying and selling, partitioned by market and month."""
    feed = markets.build_alert_feed(
        read_typed_us_trades(spark, data_dir), read_typed_fi_trades(spark, data_dir)
    )
    path = f"{output or make_staging_path(spark, 'alerts')}/feed"
    return write_table(
        feed, path, market="market", report_month=period_label("report_day")
    )


def markets_flag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each market's flagged output is coordinated, by month and overall."""
    return markets.roll_up_flags(
        read_typed_us_trades(spark, data_dir), read_typed_fi_trades(spark, data_dir)
    )


def approx_active_parties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of active insiders and issuers per market from stored monthly sketches."""
    sketches = markets.aggregate_monthly_activity(
        read_typed_us_trades(spark, data_dir), read_typed_fi_trades(spark, data_dir)
    )
    stored_sketches = write_table(
        sketches, f"{output or make_staging_path(spark, 'activity')}/months"
    )
    with_totals = stored_sketches.selectExpr(
        "* EXCEPT (period)", "explode(array(period, 'all')) AS period"
    )
    return markets.combine_activity(with_totals, "market", "period")


def approx_span_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price span quantiles for multi-party buy groups, to help choose the percentage tolerance."""
    return markets.estimate_span_quantiles(
        read_typed_us_trades(spark, data_dir),
        read_typed_fi_trades(spark, data_dir),
        (10, 25, 50, 75, 90, 99),
    )
