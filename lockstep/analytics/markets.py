"""Cross-market feeds and summaries. Markets are evaluated separately and combined only for reporting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    FI_GROUP_KEYS,
    US_GROUP_KEYS,
    evaluate_fi_groups,
    evaluate_us_buy_groups,
    filter_us_buys,
)
from lockstep.functions.dates import period_label
from lockstep.functions.numbers import amount
from lockstep.functions.sql import aliased_exprs, exprs, literal, named_exprs
from lockstep.operators.coordination import coordinated_groups, coordinated_parties
from lockstep.operators.revisions import distinct_trades
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions

_US_ALERT_KEYS = ("side", "issuer", "report_day")
_ALERT_KEYS = (*_US_ALERT_KEYS, "currency", "isin")
# A sketch retains 2 ** 14 hashes: exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_alert_feed(
    us_trades: DataFrame, fi_trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Return one row per coordinated group and side in either market, with its parties, prices and amount.

    Party lists are collected last, and only for groups that can pass the coordination check.
    """
    us_prepared = us_trades.withColumns(named_exprs(report_day="filing_day"))
    fi_prepared = distinct_trades(fi_trades, keep_history=options.keep_history)
    fi_prepared = fi_prepared.withColumns(
        named_exprs(report_day="pub_day", amount=amount("price", "volume"))
    )

    def build_alerts(
        trades: DataFrame, keys: Sequence[str], market: str, **constant_cols: str
    ) -> DataFrame:
        return (
            coordinated_parties(trades, keys, market, options, "amount", listed=True)
            .withColumns(
                named_exprs(
                    market=literal(market), parties="party_list", **constant_cols
                )
            )
            .select(
                "market",
                *_ALERT_KEYS,
                "parties",
                "trades",
                "min_price",
                "max_price",
                "amount",
            )
        )

    return build_alerts(
        us_prepared, _US_ALERT_KEYS, "us", currency="'USD'", isin="''"
    ).unionByName(build_alerts(fi_prepared, _ALERT_KEYS, "fi"))


def roll_up_flags(
    us_trades: DataFrame, fi_trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Compute the coordinated share of the buy flaggers' output by market and month, by market, and overall."""

    def count_group_rows(
        trades: DataFrame, buys: DataFrame, keys: Sequence[str], market: str
    ) -> DataFrame:
        passing_groups = coordinated_groups(buys, keys, market, options).selectExpr(
            *keys, "passes"
        )
        return lookup(
            trades.groupBy(*keys).count(), passing_groups, keys, "left"
        ).selectExpr(
            f"'{market}' AS market",
            f"{period_label(keys[1], undated='unknown')} AS period",
            "count",
            f"if(passes, concat('{market} ', issuer), NULL) AS flagged_issuer",
        )

    fi_buys = distinct_trades(fi_trades, ["buy"], keep_history=options.keep_history)
    group_counts = count_group_rows(
        us_trades, filter_us_buys(us_trades), US_GROUP_KEYS, "us"
    ).unionByName(count_group_rows(fi_buys, fi_buys, FI_GROUP_KEYS, "fi"))
    rollup_rows = group_counts.selectExpr(
        "stack(3, market, period, market, 'all', 'all', 'all') AS (market, period)",
        "count",
        "flagged_issuer",
    )
    # Ensure the grand total row exists even when both inputs are empty.
    grand_total_seed = us_trades.sparkSession.sql(
        "SELECT 'all' AS market, 'all' AS period, 0L AS count"
    )
    return (
        rollup_rows.unionByName(grand_total_seed, allowMissingColumns=True)
        .groupBy("market", "period")
        .agg(
            *aliased_exprs(
                row_count="sum(count)",
                coordinated_rows="sum(if(flagged_issuer IS NULL, 0, count))",
                flagged_issuers="count(DISTINCT flagged_issuer)",
            )
        )
        .withColumns(
            named_exprs(coordinated_share="try_divide(coordinated_rows, row_count)")
        )
    )


def aggregate_monthly_activity(us_trades: DataFrame, fi_trades: DataFrame) -> DataFrame:
    """Count trades by market and month, and build theta sketches of their parties and issuers.

    A theta sketch retains the smallest hashes of a set, so it is unaffected by duplicates or row order.
    """

    def select_with_period(trades: DataFrame, market: str, date_col: str) -> DataFrame:
        return trades.filter(f"{date_col} IS NOT NULL").selectExpr(
            f"'{market}' AS market",
            f"{period_label(date_col)} AS period",
            "party",
            "issuer",
        )

    # Prefix every value because sketches ignore the empty string, which is a valid party here.
    sketch_exprs = (
        f"theta_sketch_agg(concat(' ', {col_name}), {_SKETCH_BITS}) AS {col_name}_sketch"
        for col_name in ("party", "issuer")
    )
    all_trades = select_with_period(us_trades, "us", "filing_day").unionByName(
        select_with_period(fi_trades, "fi", "pub_day")
    )
    return all_trades.groupBy("market", "period").agg(
        *exprs("count(*) AS trades", *sketch_exprs)
    )


def combine_activity(monthly_activity: DataFrame, *keys: str) -> DataFrame:
    """Merge `aggregate_monthly_activity` rows by the given keys and estimate distinct party and issuer counts."""
    estimate_distinct = (
        f"theta_sketch_estimate(theta_union_agg({{}}, {_SKETCH_BITS}))".format
    )
    return monthly_activity.groupBy(*keys).agg(
        *aliased_exprs(
            trades="sum(trades)",
            parties=estimate_distinct("party_sketch"),
            issuers=estimate_distinct("issuer_sketch"),
        )
    )


def estimate_span_quantiles(
    us_trades: DataFrame,
    fi_trades: DataFrame,
    percentiles: Sequence[int],
    options: FlagOptions = FlagOptions(),
) -> DataFrame:
    """Compute approximate percentiles of the relative price span for buy groups with enough parties."""
    us_spans = evaluate_us_buy_groups(us_trades, options).selectExpr(
        "'us' AS market", "verdict", "span_pct"
    )
    fi_spans = (
        evaluate_fi_groups(fi_trades, options)
        .filter("side = 'buy'")
        .selectExpr("'fi' AS market", "verdict", "span_pct")
    )
    probabilities_sql = ", ".join(
        literal(percentile / 100) for percentile in percentiles
    )
    labels_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    return (
        us_spans.unionByName(fi_spans)
        .filter("verdict NOT IN ('few_parties', 'few_prices')")
        .groupBy("market")
        .agg(
            *aliased_exprs(
                group_count="count(*)",
                spans=f"percentile_approx(span_pct, array({probabilities_sql}), {_QUANTILE_ACCURACY})",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array({labels_sql}), spans)) AS (percent, span_pct)",
        )
        .selectExpr("market", "percent", "group_count", "span_pct")
    )
