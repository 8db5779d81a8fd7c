"""Match insider purchases to subsequent sales using first-in, first-out (FIFO) lot matching.

For each party and issuer, purchases and sales are each represented as consecutive intervals of cumulative
shares. A sale is matched to the purchases whose intervals it overlaps. A single sweep-line pass finds the
overlaps, avoiding a pairwise join of purchases and sales.
"""

from functools import partial

from pyspark.sql import DataFrame

from lockstep.analytics.groups import US_GROUP_KEYS, filter_us_buys
from lockstep.functions.parties import is_named
from lockstep.functions.sql import aliased_exprs, all_present, named_exprs
from lockstep.operators.coordination import coordinated_groups
from lockstep.operators.skew import (
    transform_by_group_size,
    lookup,
    with_running_aggregates,
)
from lockstep.options import FlagOptions
from lockstep.sources.workspace import staged

_HOLDING_KEYS = ("party", "issuer")
# Share quantities are matched exactly, to four decimal places.
_SHARES_TYPE = "decimal(28, 4)"
_HAS_PLAUSIBLE_SHARES = "shares BETWEEN 1e-4D AND 1e12D"


def match_sales_to_buys(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Return each buy with its sold and held shares, first and last sale days, and weighted average exit price.

    Only the latest load of each filing is used. Buys are ordered before sales on the same day. Shares sold in
    excess of earlier buys are attributed to unknown holdings and are not matched to later buys.
    """
    latest_loads = trades.groupBy("accession_url").agg(
        *aliased_exprs(loaded_at="max(loaded_at)")
    )
    valid_trades = trades.filter(
        f"{is_named('party')} AND {all_present(['issuer', 'trade_day', 'side'])} AND {_HAS_PLAUSIBLE_SHARES}"
    )
    latest_trades = lookup(
        valid_trades, latest_loads, ["accession_url", "loaded_at"], "semi"
    ).selectExpr(
        "row_id",
        *_HOLDING_KEYS,
        "trade_day",
        "filing_day",
        "side",
        "price",
        f"cast(shares AS {_SHARES_TYPE}) AS shares",
    )
    latest_trades = staged(latest_trades)
    sales_per_buy = transform_by_group_size(
        latest_trades,
        _HOLDING_KEYS,
        partial(_aggregate_sales_per_buy, sliced=False),
        partial(_aggregate_sales_per_buy, sliced=True),
    )

    passing_groups = coordinated_groups(
        filter_us_buys(trades), US_GROUP_KEYS, "us", options
    ).select(*US_GROUP_KEYS, "passes")
    buys = lookup(
        latest_trades.filter("side = 'buy'").join(sales_per_buy, "row_id", "left"),
        passing_groups,
        US_GROUP_KEYS,
        "left",
    )
    return buys.selectExpr(
        *(
            "row_id",
            *_HOLDING_KEYS,
            "trade_day",
            "price",
            "passes IS NOT NULL AS coordinated",
        ),
        "double(coalesce(sold, 0)) AS sold_shares",
        "double(shares - coalesce(sold, 0)) AS held_shares",
        *("first_sale_day", "last_sale_day", "exit_price"),
    )


def _aggregate_sales_per_buy(trades: DataFrame, sliced: bool) -> DataFrame:
    """Aggregate matched sales by the buy's row_id, omitting buys with no matched sales."""
    order_cols = ["trade_day", "side", "row_id"]
    flows = trades.withColumns(
        named_exprs(
            bought="if(side = 'buy', shares, 0)", sold="if(side = 'sell', shares, 0)"
        )
    )
    flows = with_running_aggregates(
        flows,
        _HOLDING_KEYS,
        order_cols,
        {"bought": "sum", "sold": "sum"},
        sliced=sliced,
    )
    # The running maximum shortfall equals the total shares sold from unknown holdings.
    flows = flows.withColumns(
        named_exprs(
            shortfall="greatest(sold_before + sold - bought_before - bought, 0)"
        )
    )
    flows = with_running_aggregates(
        flows, _HOLDING_KEYS, order_cols, {"shortfall": "max"}, sliced=sliced
    )

    sale_end_expr = "sold_before + sold - greatest(shortfall, shortfall_before)"
    intervals = flows.selectExpr(
        *(*_HOLDING_KEYS, "row_id"),
        "if(side = 'buy', bought_before, sold_before - coalesce(shortfall_before, 0)) AS start",
        "if(side = 'buy', struct(bought_before + bought AS end, row_id), NULL) AS buy",
        f"if(side = 'sell', struct({sale_end_expr} AS end, trade_day, if(price > 0, price, NULL) AS price), NULL) AS sale",
    ).filter("coalesce(buy.end, sale.end) > start")

    # Every overlap begins at an interval start, so forward-fill the most recent buy and sale at each start.
    filled = with_running_aggregates(
        intervals,
        _HOLDING_KEYS,
        ["start", "row_id"],
        {"buy": "max", "sale": "max"},
        sliced=sliced,
    )
    filled = filled.withColumns(
        named_exprs(buy="coalesce(buy, buy_before)", sale="coalesce(sale, sale_before)")
    )
    overlaps = filled.filter("buy.end > start AND sale.end > start")
    overlaps = overlaps.withColumns(
        named_exprs(taken="least(buy.end, sale.end) - start", row_id="buy.row_id")
    )
    agg_exprs = aliased_exprs(
        sold="sum(taken)",
        first_sale_day="min(sale.trade_day)",
        last_sale_day="max(sale.trade_day)",
        exit_price="sum(double(taken) * sale.price) / sum(if(sale.price IS NULL, NULL, double(taken)))",
    )
    return (
        overlaps.groupBy(*_HOLDING_KEYS, "row_id").agg(*agg_exprs).drop(*_HOLDING_KEYS)
    )
