"""Deduplicate trades from the Swedish register, which republishes a trade whenever it is revised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.parties import normalize_status
from lockstep.functions.sql import exprs, named_exprs
from lockstep.sources.workspace import staged

# Together with the grouping date and the party, these columns uniquely identify a trade.
TRADE_COLUMNS = (
    "issuer",
    "tx_date",
    "price",
    "volume",
    "currency",
    "isin",
    "instrument",
)
PUBLISHED_TRADE = ("pub_day", "party", *TRADE_COLUMNS)

STATUS_RANK = f"CASE {normalize_status('status')} WHEN 'revised' THEN 2 WHEN 'notification' THEN 1 ELSE 0 END"
# Matches the entire status without trimming, so a value with surrounding whitespace does not match.
IS_HISTORY = "lower(status) <=> 'history'"


def drop_history(df: DataFrame, keep_history: bool = False) -> DataFrame:
    """Drop superseded publications unless `keep_history` is set."""
    return df if keep_history else df.filter(f"NOT {IS_HISTORY}")


def deduplicate_revisions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    prefer_revised: bool = True,
) -> DataFrame:
    """Keep one row per key, by default preferring Revised, then Notification. `order_by` breaks ties.

    Null keys compare equal. Spark applies the window group limit in each task before the shuffle,
    so even a heavily duplicated trade sends only a few rows to the final task.
    """
    order_clause = ", ".join([f"{STATUS_RANK} DESC"] * prefer_revised + list(order_by))
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_clause})"
    )
    return (
        df.withColumns(named_exprs(_place=row_number_expr))
        .filter("_place = 1")
        .drop("_place")
    )


def count_revisions(typed_trades: DataFrame) -> DataFrame:
    """Return one row per current buy, with the retained record's row_id and status and the number of copies."""
    buys = drop_history(typed_trades.filter("is_buy")).withColumns(
        named_exprs(status_rank=STATUS_RANK)
    )
    survivor_expr = (
        "min(struct(-status_rank AS worse, row_id, status, status_rank)) AS survivor"
    )
    return (
        buys.groupBy(*PUBLISHED_TRADE)
        .agg(*exprs(survivor_expr, "count(*) AS copies"))
        .selectExpr(
            "survivor.row_id",
            *PUBLISHED_TRADE,
            "survivor.status",
            "survivor.status_rank",
            "copies",
        )
    )


def distinct_trades(
    typed_trades: DataFrame,
    sides: Sequence[str] = ("buy", "sell"),
    keys: Sequence[str] = PUBLISHED_TRADE,
    keep_history: bool = False,
) -> DataFrame:
    """Return the distinct `keys` for each side, as input to the coordination test.

    Duplicates match on every column the test reads, so no tiebreaker is needed.
    """
    side_exprs = ", ".join(f"if(is_{side}, '{side}', NULL)" for side in sides)
    exploded = drop_history(typed_trades, keep_history).selectExpr(
        f"explode(array({side_exprs})) AS side", *keys
    )
    return staged(exploded.filter("side IS NOT NULL").distinct())
