"""As-of join on a date column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.sql import exprs
from lockstep.operators.skew import lookup


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add `value_col` to each `left` row from the nearest `right` row with the same keys, on or before its date.

    With `forward`, match on or after the date instead. If several `right` rows share a date, the maximum
    value is used. Null keys match each other; a null date matches nothing. Both sides are first aggregated
    to one row per key and date, so the window size is bounded by the number of dates regardless of key skew.
    """
    left_dates = left.selectExpr(*keys, date_col)
    daily_values = (
        right.selectExpr(*keys, date_col, value_col)
        .unionByName(left_dates, allowMissingColumns=True)
        .filter(f"{date_col} IS NOT NULL")
        .groupBy(*keys, date_col)
        .agg(*exprs(f"max({value_col}) AS {value_col}"))
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {date_col} {'DESC' if forward else 'ASC'}"
    nearest = daily_values.selectExpr(
        *keys, date_col, f"last({value_col}, true) OVER ({window}) AS {value_col}"
    )
    return lookup(left, nearest, [*keys, date_col], "left", nulls_match=True)
