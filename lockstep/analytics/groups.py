"""Trade groups for both markets, with price statistics and coordination verdicts."""

from pyspark.sql import DataFrame

from lockstep.functions.sql import named_exprs
from lockstep.operators.coordination import (
    coordinated_parties,
    group_price_stats,
    with_verdicts,
)
from lockstep.operators.revisions import distinct_trades
from lockstep.options import FlagOptions

US_GROUP_KEYS = ("issuer", "filing_day")
FI_GROUP_KEYS = ("issuer", "pub_day", "currency", "isin")


def filter_us_buys(trades: DataFrame) -> DataFrame:
    """Return buys with non-null group keys."""
    return trades.filter(
        "side = 'buy' AND issuer IS NOT NULL AND filing_day IS NOT NULL"
    )


def evaluate_us_buy_groups(
    trades: DataFrame, options: FlagOptions = FlagOptions(), *sum_cols: str
) -> DataFrame:
    """Return the coordination verdict for each issuer and filing day with at least one buy."""
    return with_verdicts(
        group_price_stats(filter_us_buys(trades), US_GROUP_KEYS, *sum_cols),
        "us",
        options,
    )


def us_days(trades: DataFrame) -> DataFrame:
    """Aggregate every issuer and filing day, even without buys. ``trades`` counts all rows; other stats cover only buys."""
    buy_only_cols = named_exprs(
        party="if(side = 'buy', party, NULL)", price="if(side = 'buy', price, NULL)"
    )
    return group_price_stats(trades.withColumns(buy_only_cols), US_GROUP_KEYS)


def get_coordinated_us_buyers(
    trades: DataFrame, options: FlagOptions = FlagOptions(), *sum_cols: str
) -> DataFrame:
    """Return one row per coordinated group and buying party."""
    return coordinated_parties(
        filter_us_buys(trades), US_GROUP_KEYS, "us", options, *sum_cols
    )


def evaluate_fi_groups(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Return the coordination verdict for each side, issuer, publication day and security in the Swedish register."""
    deduplicated = distinct_trades(trades, keep_history=options.keep_history)
    return with_verdicts(
        group_price_stats(deduplicated, ["side", *FI_GROUP_KEYS]), "fi", options
    )
