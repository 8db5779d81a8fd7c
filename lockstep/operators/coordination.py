"""The coordination test: a group passes if it has enough parties and enough prices within a narrow price span.

The test applies to a whole group, so a single outlier price fails it. It compares unrounded doubles.

Trades are aggregated by group and party and then by group, using constant memory per key. This yields each
group's size and every statistic except the median. Medians are then computed only for groups that need them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.numbers import total
from lockstep.functions.sql import all_present, exprs, literal, named_exprs
from lockstep.operators.medians import median_across_tasks, median_in_one_task
from lockstep.operators.skew import lookup, max_group_rows
from lockstep.operators.sparse_join import prefiltered_inner_lookup
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed, staged, stage_and_count

# The base of the percentage tolerance for each market, as a SQL template over a group's median price.
_SCALES = {"us": "abs({})", "fi": "greatest({}, 1e-9D)"}

_PARTY_COUNT = "count(DISTINCT party)"
# An upper bound on the distinct count that avoids a shuffle by party.
_PARTY_COUNT_UPPER_BOUND = "if(min(party) = max(party), 1L, count(*))"
_PARTY_SET_SIZE = "bigint(size(collect_set(party)))"
_PARTY_LIST = "sort_array(collect_set(party)) AS party_list"

STAT_COLUMNS = (
    "trades",
    "parties",
    "priced_trades",
    "min_price",
    "max_price",
    "median_price",
    "span_abs",
    "span_pct",
    "verdict",
)


def price_tolerance(price: str, options: FlagOptions) -> str:
    """Return a SQL expression for the maximum allowed US price span at the given price."""
    return f"greatest({literal(options.abs_tol)}, {literal(options.pct_tol)} * abs({price}))"


def may_be_within_tolerance(options: FlagOptions) -> str:
    """Return a predicate for whether a US group is within tolerance for some median in [min_price, max_price]."""
    return f"max_price - min_price <= {price_tolerance('greatest(abs(min_price), abs(max_price))', options)}"


def must_be_within_tolerance(options: FlagOptions) -> str:
    """Return a predicate for whether a US group is within tolerance for every median in [min_price, max_price].

    When it holds, the median does not need to be computed.
    """
    return f"max_price - min_price <= {price_tolerance('greatest(min_price, -max_price, 0D)', options)}"


def verdict(market: str, abs_tol: str, pct_tol: str, min_parties: str) -> str:
    """Return SQL for the reason a `group_price_stats` row passes ('pass_...') or fails, given thresholds as SQL."""
    return f"""CASE
        WHEN parties < {min_parties} THEN 'few_parties'
        WHEN priced_trades < {min_parties} THEN 'few_prices'
        WHEN max_price - min_price <= {abs_tol} THEN 'pass_abs'
        WHEN max_price - min_price <= {pct_tol} * {_SCALES[market].format("median_price")} THEN 'pass_pct'
        ELSE 'wide_span'
    END"""


def group_price_stats(
    trades: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Count the trades, parties and prices of each group, and compute its price range and median.

    `trades` must have party and price columns. The columns in `sum_cols` are also summed. Trades with
    a null key are excluded.
    """
    trades = _select_keyed_trades(trades, keys, sum_cols)
    return _with_medians(_aggregate_groups(trades, keys, sum_cols), trades, keys)


def with_verdicts(
    stats: DataFrame, market: str, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Add span_abs, span_pct, verdict and passes columns to a market's group statistics."""
    scale = _SCALES[market].format("median_price")
    verdict_expr = verdict(
        market,
        literal(options.abs_tol),
        literal(options.pct_tol),
        f"{options.min_parties:d}",
    )
    return stats.withColumns(
        named_exprs(
            span_abs="max_price - min_price",
            span_pct=f"(max_price - min_price) / if({scale} = 0, 1, {scale})",
            verdict=verdict_expr,
            passes=f"startswith({verdict_expr}, 'pass')",
        )
    )


def coordinated_groups(
    trades: DataFrame,
    keys: Sequence[str],
    market: str,
    options: FlagOptions = FlagOptions(),
    *sum_cols: str,
) -> DataFrame:
    """Return the statistics of the groups that pass the coordination test."""
    return _find_passing_groups(
        _select_keyed_trades(trades, keys, sum_cols), keys, market, options, sum_cols
    )


def coordinated_parties(
    trades: DataFrame,
    keys: Sequence[str],
    market: str,
    options: FlagOptions = FlagOptions(),
    *sum_cols: str,
    listed: bool = False,
) -> DataFrame:
    """Return each passing group's statistics once per distinct ``party``. ``is_first`` marks one row per group.

    With `listed`, return one row per group with its parties sorted in ``party_list``. Parties are then collected
    and counted in the same pass as the median, which shuffles far less, but one task holds a group's entire list.
    """
    trades = _select_keyed_trades(trades, keys, sum_cols)
    if listed:
        return _find_passing_groups(
            trades, keys, market, options, sum_cols, listed=True
        )
    groups = staged(
        _find_passing_groups(
            trades, keys, market, options, sum_cols, "min(party) AS first_party"
        )
    )
    parties = (
        lookup(trades.selectExpr(*keys, "party"), groups, keys, "semi")
        .filter("party IS NOT NULL")
        .distinct()
    )
    return lookup(parties, groups, keys).selectExpr(
        "* EXCEPT (first_party)", "party = first_party AS is_first"
    )


def _select_keyed_trades(
    trades: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    return trades.selectExpr(*keys, "party", "price", *sum_cols).filter(
        all_present(keys)
    )


def _aggregate_exprs(sum_cols: Sequence[str], parties: str) -> list[str]:
    counts = [
        "count(*) AS trades",
        f"{parties} AS parties",
        "count(price) AS priced_trades",
    ]
    totals = [f"{total(column)} AS {column}" for column in sum_cols]
    return [*counts, "min(price) AS min_price", "max(price) AS max_price", *totals]


def _aggregate_groups(
    trades: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    *extra_aggs: str,
    parties: str = _PARTY_COUNT,
) -> DataFrame:
    return trades.groupBy(*keys).agg(
        *exprs(*_aggregate_exprs(sum_cols, parties), *extra_aggs)
    )


def _find_passing_groups(
    trades: DataFrame,
    keys: Sequence[str],
    market: str,
    options: FlagOptions,
    sum_cols: Sequence[str],
    *extra_aggs: str,
    listed: bool = False,
) -> DataFrame:
    """Prefilter groups using the most lenient median in their price range, then test the rest with the exact median."""
    min_scale, max_scale = (
        _SCALES[market].format(price) for price in ("min_price", "max_price")
    )
    stats = (
        _aggregate_groups(trades, keys, (), parties=_PARTY_COUNT_UPPER_BOUND)
        if listed
        else _aggregate_groups(trades, keys, sum_cols, *extra_aggs)
    )
    best_case = stats.withColumns(
        named_exprs(median_price=f"if({min_scale} > {max_scale}, min_price, max_price)")
    )
    candidates = (
        with_verdicts(best_case, market, options)
        .filter("passes")
        .select(*stats.columns)
    )
    recomputed_aggs = (
        [*_aggregate_exprs(sum_cols, _PARTY_SET_SIZE), *extra_aggs, _PARTY_LIST]
        if listed
        else []
    )
    return with_verdicts(
        _with_medians(candidates, trades, keys, recomputed_aggs), market, options
    ).filter("passes")


def _with_medians(
    groups: DataFrame,
    trades: DataFrame,
    keys: Sequence[str],
    recomputed_aggs: Sequence[str] = (),
) -> DataFrame:
    """Add median_price to the output of `_aggregate_groups`. Groups too large for one task use a distributed median.

    If given, `recomputed_aggs` replace the existing aggregates. They are computed in the same pass over the trades
    as the median, so only the groups' keys are shuffled for the join.
    """
    has_trivial_median = "(priced_trades <= 2 OR min_price = max_price)"
    is_oversized = (
        f"(NOT {has_trivial_median} AND priced_trades > {max_group_rows(groups)})"
    )
    groups, oversized_count = stage_and_count(groups, is_oversized)
    agg_exprs = recomputed_aggs or [
        f"any_value({name}) AS {name}" for name in groups.columns if name not in keys
    ]

    def select_prices(group_filter: str) -> DataFrame:
        if recomputed_aggs:
            return prefiltered_inner_lookup(
                trades, groups.filter(group_filter).select(*keys), keys
            )
        return lookup(
            trades.selectExpr(*keys, "price"), groups.filter(group_filter), keys
        )

    if recomputed_aggs:
        result = median_in_one_task(
            select_prices(f"NOT {is_oversized}"), keys, "price", *agg_exprs
        )
    else:
        trivial_groups = groups.filter(has_trivial_median).withColumns(
            named_exprs(median_price="min_price / 2 + max_price / 2")
        )
        single_task_prices = select_prices(
            f"NOT {has_trivial_median} AND NOT {is_oversized}"
        )
        result = trivial_groups.unionByName(
            median_in_one_task(single_task_prices, keys, "price", *agg_exprs)
        )
    if not oversized_count:
        return result
    return result.unionByName(
        median_across_tasks(
            checkpointed(select_prices(is_oversized)), keys, "price", *agg_exprs
        )
    )
