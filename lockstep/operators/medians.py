"""Exact medians for groups of any size.

Each function returns one row per group, with ``median_<column>`` and the named `aggregates`. The
median ignores nulls and averages the two middle values when the count is even. Keys must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.sql import exprs
from lockstep.operators.skew import (
    transform_by_group_size,
    lookup,
    with_running_aggregates,
)
from lockstep.sources.workspace import checkpointed


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: str
) -> DataFrame:
    """Compute each group's median, choosing the single-task or distributed strategy by group size."""
    return transform_by_group_size(
        df,
        keys,
        lambda regular_df: median_in_one_task(regular_df, keys, column, *aggregates),
        lambda oversized_df: median_across_tasks(
            oversized_df, keys, column, *aggregates
        ),
    )


def median_in_one_task(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: str
) -> DataFrame:
    """Compute medians with a single shuffle. One task holds all distinct values of a group."""
    return df.groupBy(*keys).agg(
        *exprs(f"median({column}) AS median_{column}", *aggregates)
    )


def median_across_tasks(
    df: DataFrame, keys: Sequence[str], column: str, *aggregates: str
) -> DataFrame:
    """Compute medians by finding each group's middle values from range-partitioned cumulative counts."""
    totals = checkpointed(
        df.groupBy(*keys).agg(*exprs(f"count({column}) AS _values", *aggregates))
    )
    value_counts = df.filter(f"{column} IS NOT NULL").groupBy(*keys, column).count()
    cumulative_counts = with_running_aggregates(
        value_counts, keys, [column], {"count": "sum"}, sliced=True
    )
    medians = (
        lookup(cumulative_counts, totals.selectExpr(*keys, "_values"), keys)
        .filter("_values BETWEEN 2 * count_before AND 2 * (count_before + count)")
        .groupBy(*keys)
        .agg(*exprs(f"min({column}) / 2 + max({column}) / 2 AS median_{column}"))
    )
    return totals.drop("_values").join(medians, list(keys), "left")
