"""Time-series analysis of coordinated US buying: rolling windows, episodes and flag history by load date.

Window functions run on daily aggregates, so partition size is bounded by the date range even for skewed issuers.
"""

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    US_GROUP_KEYS,
    evaluate_us_buy_groups,
    filter_us_buys,
)
from lockstep.functions.dates import to_utc_date
from lockstep.functions.numbers import total
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.operators.coordination import (
    coordinated_groups,
    may_be_within_tolerance,
    must_be_within_tolerance,
    with_verdicts,
)
from lockstep.operators.medians import aggregate_with_median
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed


def find_rolling_clusters(
    trades_df: DataFrame, options: FlagOptions = FlagOptions(), days: int = 7
) -> DataFrame:
    """Find rolling windows of `days` days in which an issuer's buys pass the coordination test.

    Each window ends on a filing date with a buy. Daily price ranges prune most windows, so buys are
    replicated only into those that might pass.
    """
    daily_df = evaluate_us_buy_groups(trades_df, options)
    window = f"OVER (PARTITION BY issuer ORDER BY unix_date(filing_day) RANGE {days - 1:d} PRECEDING)"
    rolling_stats_df = daily_df.selectExpr(
        "issuer",
        "filing_day AS end_day",
        "passes AS passes_alone",
        f"collect_list(filing_day) {window} AS pool_days",
        f"sum(parties) {window} AS most_parties",
        f"min(min_price) {window} AS min_price",
        f"max(max_price) {window} AS max_price",
    )
    candidates_df = rolling_stats_df.filter(
        f"most_parties >= {options.min_parties:d} AND {may_be_within_tolerance(options)}"
    ).selectExpr(
        "issuer",
        "end_day",
        "passes_alone",
        "bigint(size(pool_days)) AS active_days",
        "explode(pool_days) AS filing_day",
    )
    window_buys_df = lookup(
        filter_us_buys(trades_df).selectExpr(*US_GROUP_KEYS, "party", "price"),
        candidates_df,
        US_GROUP_KEYS,
    )
    passing_df = coordinated_groups(
        checkpointed(window_buys_df),
        ["issuer", "end_day", "active_days", "passes_alone"],
        "us",
        options,
    )
    return passing_df.selectExpr(
        "issuer",
        "end_day",
        "active_days",
        "parties",
        "trades",
        "span_abs",
        "median_price",
        "passes_alone",
    )


def build_coordination_episodes(
    trades_df: DataFrame, options: FlagOptions = FlagOptions(), max_gap_days: int = 14
) -> DataFrame:
    """Sessionize each issuer's flagged days into episodes, splitting on gaps longer than `max_gap_days`."""
    window = "OVER (PARTITION BY issuer ORDER BY filing_day)"
    episode_start = f"if(datediff(filing_day, lag(filing_day) {window}) <= {max_gap_days:d}, NULL, filing_day)"
    episode_days_df = (
        evaluate_us_buy_groups(trades_df, options)
        .filter("passes")
        .selectExpr(
            *US_GROUP_KEYS,
            f"{episode_start} AS start_day",
            f"row_number() {window} AS day_no",
        )
        .selectExpr(*US_GROUP_KEYS, "day_no", f"max(start_day) {window} AS first_day")
    )
    return (
        lookup(filter_us_buys(trades_df), episode_days_df, US_GROUP_KEYS)
        .groupBy("issuer", "first_day")
        .agg(
            *aliased_exprs(
                last_day="max(filing_day)",
                passing_days="max(day_no) - min(day_no) + 1L",
                parties="count(DISTINCT party)",
                trades="count(*)",
                amount=total("amount"),
            )
        )
    )


def build_flag_history(
    trades_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Return the load date intervals during which each group was flagged, based on the buys loaded so far."""
    window = f"OVER (PARTITION BY {', '.join(US_GROUP_KEYS)} ORDER BY load_day)"
    return (
        _evaluate_groups_by_load_day(trades_df, options)
        .selectExpr(
            *US_GROUP_KEYS,
            "load_day",
            "parties",
            "passes",
            f"lag(passes, 1, false) {window} AS passed",
        )
        .filter("passes != passed")
        .selectExpr("*", f"lead(load_day) {window} AS withdrawn_on")
        .filter("passes")
        .selectExpr(
            *US_GROUP_KEYS,
            "load_day AS flagged_from",
            "withdrawn_on",
            "parties AS parties_at_start",
        )
    )


def _evaluate_groups_by_load_day(
    trades_df: DataFrame, options: FlagOptions
) -> DataFrame:
    """Run the coordination test on each group as of each of its load dates.

    Counts and price ranges are running aggregates. The median cannot be computed that way, but it only
    affects the result when the price span is near the tolerance, so it is computed only for those dates.
    """
    snapshot_keys = [*US_GROUP_KEYS, "load_day"]
    buys_df = filter_us_buys(trades_df).selectExpr(
        *US_GROUP_KEYS, f"{to_utc_date('loaded_at')} AS load_day", "party", "price"
    )
    first_seen_df = buys_df.groupBy(*US_GROUP_KEYS, "party").agg(
        *aliased_exprs(load_day="min(load_day)")
    )
    cumulative_window = (
        f"OVER (PARTITION BY {', '.join(US_GROUP_KEYS)} ORDER BY load_day)"
    )
    snapshots_df = checkpointed(
        buys_df.drop("party")
        .unionByName(first_seen_df, allowMissingColumns=True)
        .groupBy(*snapshot_keys)
        .agg(
            *aliased_exprs(
                parties=f"sum(count(party)) {cumulative_window}",
                priced_trades=f"sum(count(price)) {cumulative_window}",
                min_price=f"min(min(price)) {cumulative_window}",
                max_price=f"max(max(price)) {cumulative_window}",
            )
        )
        .filter(f"least(parties, priced_trades) >= {options.min_parties:d}")
    )
    borderline_df = snapshots_df.filter(
        f"{may_be_within_tolerance(options)} AND NOT {must_be_within_tolerance(options)}"
    ).selectExpr(*snapshot_keys)
    loaded_buys_df = lookup(
        buys_df.withColumnRenamed("load_day", "loaded_on"), borderline_df, US_GROUP_KEYS
    ).filter("loaded_on <= load_day")
    medians_df = aggregate_with_median(
        checkpointed(loaded_buys_df.selectExpr(*snapshot_keys, "price")),
        snapshot_keys,
        "price",
    )
    with_medians_df = snapshots_df.join(medians_df, snapshot_keys, "left").withColumns(
        named_exprs(median_price="coalesce(median_price, min_price)")
    )
    return with_verdicts(with_medians_df, "us", options)
