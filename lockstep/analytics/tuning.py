"""Analyze the sensitivity of US flags to the flagging options, and their predictive value."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    US_GROUP_KEYS,
    evaluate_us_buy_groups,
    filter_us_buys,
    us_days,
)
from lockstep.functions.sql import aliased_exprs, all_present, literal, named_exprs
from lockstep.operators.as_of import join_as_of
from lockstep.operators.coordination import coordinated_groups, verdict
from lockstep.operators.frames import select_once
from lockstep.operators.medians import aggregate_with_median
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed, staged

_THRESHOLD_COLUMNS = ("abs_tol", "pct_tol", "min_parties")


def sweep_tolerances(
    trades_df: DataFrame,
    abs_tols: Sequence[float],
    pct_tols: Sequence[float],
    min_parties: Sequence[int],
) -> DataFrame:
    """Count flagged groups, issuers and rows for each threshold combination, aggregating the trades only once."""
    loosest_verdict = verdict(
        "us", literal(max(abs_tols)), literal(max(pct_tols)), f"{min(min_parties):d}"
    )
    combinations = dict.fromkeys(product(abs_tols, pct_tols, min_parties))
    structs = ", ".join(
        f"struct({literal(abs_tol)}, {literal(pct_tol)}, {min_count:d})"
        for abs_tol, pct_tol, min_count in combinations
    )
    grid_expr = f"inline(array({structs})) AS ({', '.join(_THRESHOLD_COLUMNS)})"
    passing_df = (
        us_days(trades_df)
        .filter(f"startswith({loosest_verdict}, 'pass')")
        .selectExpr("*", grid_expr)
        .filter(f"startswith({verdict('us', *_THRESHOLD_COLUMNS)}, 'pass')")
        .selectExpr(*_THRESHOLD_COLUMNS, "issuer", "trades")
    )
    grid_df = trades_df.sparkSession.sql(f"SELECT {grid_expr}")
    return (
        passing_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(
            *aliased_exprs(
                passing_groups="count(issuer)",
                issuers="count(DISTINCT issuer)",
                flagged_rows="coalesce(sum(trades), 0)",
            )
        )
    )


def compare_date_bases(
    trades_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Count each issuer's rows flagged when grouping by filing date only, trade date only, both or neither."""
    trades_df = staged(
        trades_df.selectExpr(
            "issuer", "filing_day", "trade_day", "side", "party", "price"
        )
    )
    counts_df = (
        trades_df.filter("issuer IS NOT NULL")
        .groupBy("issuer", "filing_day", "trade_day")
        .count()
    )
    for basis in ("filing", "trade"):
        keys = ["issuer", f"{basis}_day"]
        passing_df = coordinated_groups(
            trades_df.filter("side = 'buy'"), keys, "us", options
        )
        counts_df = lookup(
            counts_df, passing_df.selectExpr(*keys, f"true AS by_{basis}"), keys, "left"
        )
    conditions = {
        "both_bases": "by_filing AND by_trade",
        "filing_only": "by_filing AND by_trade IS NULL",
        "trade_only": "by_filing IS NULL AND by_trade",
        "neither": "by_filing IS NULL AND by_trade IS NULL",
    }
    agg_exprs = {
        name: f"sum(if({condition}, count, 0))"
        for name, condition in conditions.items()
    }
    return counts_df.groupBy("issuer").agg(*aliased_exprs(**agg_exprs))


def check_joint_filings(
    trades_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """For each flagged group, check whether one joint filing covers all parties and whether all buys are grants."""
    filing_stats_df = (
        lookup(
            filter_us_buys(trades_df),
            evaluate_us_buy_groups(trades_df, options).filter("passes"),
            US_GROUP_KEYS,
            "semi",
        )
        .selectExpr(
            *US_GROUP_KEYS,
            "party",
            "code",
            "explode(array(accession_url, NULL)) AS filing",
        )
        .groupBy(*US_GROUP_KEYS, "filing")
        .agg(
            *aliased_exprs(
                parties="count(DISTINCT party)", grants_only="bool_and(code = 'A')"
            )
        )
    )
    # The row with a null filing is the rollup for the whole group.
    max_filing_parties = "max(if(filing IS NULL, NULL, parties))"
    return filing_stats_df.groupBy(*US_GROUP_KEYS).agg(
        *aliased_exprs(
            parties="max(parties)",
            filings="count(filing)",
            largest_filing_parties=max_filing_parties,
            one_filing_covers_all=f"{max_filing_parties} = max(parties)",
            grants_only="bool_and(grants_only)",
        )
    )


def compare_price_after_signal(
    trades_df: DataFrame,
    options: FlagOptions = FlagOptions(),
    min_days: int = 30,
    max_days: int = 90,
) -> DataFrame:
    """Compare each group's median buy price with the issuer's first daily median `min_days` to `max_days` later."""
    trades_df = staged(
        trades_df.selectExpr(
            "issuer", "filing_day", "trade_day", "side", "party", "price"
        )
    )
    groups_df = evaluate_us_buy_groups(trades_df, options).filter("median_price > 0")
    entry_prices_df = groups_df.selectExpr(
        *US_GROUP_KEYS,
        "passes AS coordinated",
        "median_price AS entry_price",
        f"filing_day + {min_days:d} AS trade_day",
    )
    day_keys = ["issuer", "trade_day"]
    priced_df = select_once(trades_df, *day_keys, "price").filter(
        f"price > 0 AND {all_present(day_keys)}"
    )
    daily_prices_df = aggregate_with_median(priced_df, day_keys, "price")
    daily_prices_df = daily_prices_df.selectExpr(
        "*", "struct(trade_day AS day, median_price AS price) AS later"
    )
    return (
        join_as_of(
            checkpointed(entry_prices_df),
            daily_prices_df,
            ["issuer"],
            "trade_day",
            "later",
            forward=True,
        )
        .withColumns(
            named_exprs(
                later=f"if(datediff(later.day, filing_day) <= {max_days:d}, later, NULL)"
            )
        )
        .selectExpr(
            *US_GROUP_KEYS,
            "coordinated",
            "entry_price",
            "later.day AS later_day",
            "later.price AS later_price",
            "later.price / entry_price AS price_ratio",
        )
    )
