"""Summary statistics for US issuers and insiders."""

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    US_GROUP_KEYS,
    get_coordinated_us_buyers,
    evaluate_us_buy_groups,
)
from lockstep.functions.dates import month_start
from lockstep.functions.numbers import total
from lockstep.functions.parties import is_named
from lockstep.functions.sql import aliased_exprs, exprs, named_exprs
from lockstep.operators.coordination import group_price_stats, with_verdicts
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions

_FILING_MONTH = f"{month_start('filing_day')} AS filing_month"


def rank_top_issuers(
    trades: DataFrame, options: FlagOptions = FlagOptions(), top_n: int = 10
) -> DataFrame:
    """Return the top issuers per month, ranked by coordinated days and then by distinct parties."""
    rank_expr = "row_number() OVER (PARTITION BY filing_month ORDER BY passing_days DESC, parties DESC, issuer)"
    return (
        get_coordinated_us_buyers(trades, options, "amount")
        .groupBy(*exprs(_FILING_MONTH, "issuer"))
        .agg(
            *aliased_exprs(
                passing_days="count_if(is_first)",
                parties="count(DISTINCT party)",
                amount=total("amount", "is_first"),
            )
        )
        .selectExpr(
            "filing_month",
            f"{rank_expr} AS place",
            "issuer",
            "passing_days",
            "parties",
            "amount",
        )
        .filter(f"place <= {top_n:d}")
    )


def compute_issuer_flows(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Compute monthly buy and sell amounts per issuer, with their coordinated portions and running totals."""
    groups = with_verdicts(
        group_price_stats(trades, [*US_GROUP_KEYS, "side"], "amount"), "us", options
    )
    flow_conditions = {
        "bought": "side = 'buy'",
        "sold": "side = 'sell'",
        "coordinated_bought": "side = 'buy' AND passes",
        "coordinated_sold": "side = 'sell' AND passes",
    }
    cumulative_window = "OVER (PARTITION BY issuer ORDER BY filing_month)"
    return (
        groups.groupBy(*exprs("issuer", _FILING_MONTH))
        .agg(
            *exprs(
                *(
                    f"{total('amount', condition)} AS {name}"
                    for name, condition in flow_conditions.items()
                )
            )
        )
        .withColumns(
            named_exprs(
                bought_to_date=f"sum(bought) {cumulative_window}",
                sold_to_date=f"sum(sold) {cumulative_window}",
            )
        )
    )


def build_party_profiles(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Summarize each named party's trading activity, including how many of its buy groups were coordinated."""
    passing_groups = (
        evaluate_us_buy_groups(trades, options)
        .filter("passes")
        .selectExpr(*US_GROUP_KEYS, "passes")
    )
    is_buy, is_sell = "side = 'buy'", "side = 'sell'"
    # For each party and issuer, collect_set is bounded by the number of calendar days.
    per_issuer_aggs = {
        "trades": "count(*)",
        "buys": f"count_if({is_buy})",
        "sells": f"count_if({is_sell})",
        "issuers": "int(issuer IS NOT NULL)",
        "buy_groups": f"size(collect_set(if({is_buy} AND issuer IS NOT NULL, filing_day, NULL)))",
        "passing_groups": f"size(collect_set(if({is_buy} AND passes, filing_day, NULL)))",
        "bought": total("amount", is_buy),
        "sold": total("amount", is_sell),
    }
    per_party_aggs = {name: f"sum({name})" for name in per_issuer_aggs}
    return (
        lookup(trades.filter(is_named("party")), passing_groups, US_GROUP_KEYS, "left")
        .groupBy("party", "issuer")
        .agg(
            *aliased_exprs(
                **per_issuer_aggs,
                first_day="min(filing_day)",
                last_day="max(filing_day)",
            )
        )
        .groupBy("party")
        .agg(
            *aliased_exprs(
                **per_party_aggs, first_day="min(first_day)", last_day="max(last_day)"
            )
        )
    )
