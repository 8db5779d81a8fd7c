"""Generic DataFrame utilities with no trade-specific logic."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.sources.workspace import checkpointed

_ROWS_PER_ORDERED_TASK = 100_000


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if downstream filters reference it.

    Predicate pushdown inlines a projection's expressions into each filter. A filter on a generator's
    output cannot be pushed below it, so exploding a one-element array prevents re-evaluation.
    """
    return df.withColumn(name, F.expr(f"explode_outer(array({expression}))"))


def select_once(df: DataFrame, *columns: str) -> DataFrame:
    """Select parsed columns, evaluating each once, ahead of unselective filters that reference them repeatedly."""
    return df.selectExpr(f"inline_outer(array(struct({', '.join(columns)})))")


def order_deterministically(df: DataFrame) -> DataFrame:
    """Repartition by all columns and sort within each partition.

    This makes seeded sampling and floating-point sums independent of the input's partitioning and order.
    """
    df = checkpointed(df)
    num_partitions = 1 + df.count() // _ROWS_PER_ORDERED_TASK
    return checkpointed(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(*df.columns)
    )
