"""Detect coordinated buying masked by price outliers by finding the best narrow price band in each failed group.

A band starts at one of the group's prices and extends upward by the price tolerance. Joining each price
to the trades in its band would be quadratic, so bands are counted in a single sweep-line pass. Each party's
prices are merged into intervals in which consecutive prices are within tolerance. A band can overlap at most
one interval per party, so its party count is the number of intervals that start before the band ends minus
the number that end before it starts.
"""

from functools import partial

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    US_GROUP_KEYS,
    evaluate_us_buy_groups,
    filter_us_buys,
)
from lockstep.functions.sql import aliased_exprs, exprs, named_exprs
from lockstep.operators.coordination import price_tolerance
from lockstep.operators.skew import (
    transform_by_group_size,
    lookup,
    with_running_aggregates,
)
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed, staged

# Floating-point boundary where "q - price <= reach" becomes false: price + reach, corrected for the
# rounding error of that sum and the half ULP lost to rounding in the subtraction.
_BAND_EDGE = """(price + reach) + (
    if(abs(price) < reach, price - ((price + reach) - reach), 0) + coalesce(pow(2, floor(log2(reach)) - 53), 0)
)"""


def find_tight_subgroups(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """For each group whose price span is too wide, return the band with the most parties if it meets `min_parties`."""
    all_buys = staged(
        filter_us_buys(trades).selectExpr(*US_GROUP_KEYS, "side", "party", "price")
    )
    wide_span_groups = checkpointed(
        evaluate_us_buy_groups(all_buys, options)
        .filter("verdict = 'wide_span'")
        .selectExpr(*US_GROUP_KEYS)
    )
    priced_buys = all_buys.filter("price IS NOT NULL").drop("side")

    def find_best_bands(buys: DataFrame, sliced: bool) -> DataFrame:
        party_price_counts = (
            lookup(buys, wide_span_groups, US_GROUP_KEYS, "semi")
            .groupBy(*US_GROUP_KEYS, "party", "price")
            .count()
        )
        # Repartition unsliced groups once so that all downstream steps reuse the same shuffle.
        price_levels = _aggregate_price_levels(
            (
                party_price_counts
                if sliced
                else party_price_counts.repartition(*US_GROUP_KEYS)
            ),
            options,
            sliced,
        )
        best_band_expr = "max(struct(parties, -low_price AS lowest, low_price, high_price, trades)) AS best"
        return (
            _compute_price_bands(price_levels, options, sliced)
            .groupBy(*US_GROUP_KEYS)
            .agg(*exprs(best_band_expr, "sum(at_low_price) AS priced"))
        )

    best_bands = transform_by_group_size(
        priced_buys,
        US_GROUP_KEYS,
        partial(find_best_bands, sliced=False),
        partial(find_best_bands, sliced=True),
    )
    return best_bands.filter(f"best.parties >= {options.min_parties:d}").selectExpr(
        *US_GROUP_KEYS,
        "best.low_price",
        "best.high_price",
        "best.parties",
        "best.trades",
        "priced - best.trades AS trades_outside",
    )


def _aggregate_price_levels(
    party_price_counts: DataFrame, options: FlagOptions, sliced: bool
) -> DataFrame:
    """Count the trades, interval starts and interval ends at each distinct price in a group."""
    with_previous_price = with_running_aggregates(
        party_price_counts,
        [*US_GROUP_KEYS, "party"],
        ["price"],
        {"price": "max"},
        sliced=sliced,
    )
    extends_interval = (
        f"(price - price_before <= {price_tolerance('price_before', options)})"
    )
    # Emit an interval end at every price, and offset it with -1 if the party's next price extends the interval.
    events_expr = f"""stack(2,
        price, count, if({extends_interval}, 0, 1), 1,
        if({extends_interval}, price_before, NULL), 0L, 0, -1
    ) AS (price, trades, begun, ended)"""
    return (
        with_previous_price.selectExpr(*US_GROUP_KEYS, events_expr)
        .filter("price IS NOT NULL")
        .groupBy(*US_GROUP_KEYS, "price")
        .agg(
            *aliased_exprs(trades="sum(trades)", begun="sum(begun)", ended="sum(ended)")
        )
    )


def _compute_price_bands(
    price_levels: DataFrame, options: FlagOptions, sliced: bool
) -> DataFrame:
    """Compute counts for the band starting at each price as the difference of the running totals at its bounds."""
    band_bounds = price_levels.withColumns(
        named_exprs(reach=price_tolerance("price", options))
    ).withColumns(named_exprs(edge=_BAND_EDGE))
    # A band's end event sorts before (step 0, exclusive) or after (step 2, inclusive) a price exactly on its boundary.
    events_expr = """stack(2,
        price, 1, price, trades, begun, ended,
        edge, if(edge - price <= reach, 2, 0), NULL, 0L, 0L, 0L
    ) AS (position, step, price, trades, begun, ended)"""
    events = band_bounds.selectExpr(*US_GROUP_KEYS, "price AS low_price", events_expr)
    running_aggs = {"trades": "sum", "begun": "sum", "ended": "sum", "price": "max"}
    events = with_running_aggregates(
        events,
        US_GROUP_KEYS,
        ["position", "step", "low_price"],
        running_aggs,
        sliced=sliced,
    )
    return events.groupBy(*US_GROUP_KEYS, "low_price").agg(
        *aliased_exprs(
            parties="sum(if(step = 1, -ended_before, begun_before))",
            trades="sum(if(step = 1, -trades_before, trades_before))",
            high_price="max(price_before)",
            at_low_price="sum(trades)",
        )
    )
