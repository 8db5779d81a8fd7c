"""Joins and per-group operations that handle skewed keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.sql import exprs, named_exprs
from lockstep.sources.workspace import checkpointed, staged, stage_and_count

# Session config key for the maximum number of rows in a group processed by a single task.
MAX_GROUP_ROWS = "spark.lockstep.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000

_TILE_SIDE = 512
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "max": "greatest({}, {})",
}

Transform = Callable[[DataFrame], DataFrame]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table on possibly skewed keys, preserving the column order of `df`.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and no downstream step relies on the join's partitioning. Neither holds when the lookup table is
    aggregated by the join keys. Also joining on a hash of the keys forces a separate shuffle, so Spark
    measures the table, broadcasts it if it is small, and otherwise splits the skewed partitions.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    conditions += [f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined if how in ("semi", "anti") else joined.drop(*key_aliases.values())


def max_group_rows(df: DataFrame) -> int:
    """Return the per-group row limit configured in the DataFrame's session."""
    return int(df.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def _find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of the groups that exceed the row limit, or None if there are none."""
    # Staging gives Spark the actual size, so it can broadcast a short key list and split the rows without a shuffle.
    oversized_counts = df.groupBy(*keys).count().filter(f"count > {max_group_rows(df)}")
    oversized_keys, num_groups = stage_and_count(oversized_counts.drop("count"))
    return oversized_keys if num_groups else None


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], regular_fn: Transform, oversized_fn: Transform
) -> DataFrame:
    """Apply one of two equivalent transforms to each group, based on its row count.

    `regular_fn` receives only groups within the row limit and may process a group in one task.
    `oversized_fn` receives the remaining groups, checkpointed, and must distribute each across tasks.
    Group sizes are counted eagerly. Keys must not be null.
    """
    oversized_keys = _find_oversized_groups(df, keys)
    if oversized_keys is None:
        return regular_fn(df)
    oversized_df = checkpointed(lookup(df, oversized_keys, keys, "semi"))
    return regular_fn(lookup(df, oversized_keys, keys, "anti")).unionByName(
        oversized_fn(oversized_df)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, str],
    *,
    sliced: bool,
) -> DataFrame:
    """Add ``<column>_before`` for each column in `aggregates`: its "sum" or "max" over the group's preceding rows.

    `order_by` must be unique within a group. With `sliced`, groups are range-partitioned by `order_by`.
    Each range is processed by its own task and combined with the aggregates of the preceding ranges.
    """

    def build_running_expr(
        column: str, partition_by: Sequence[str], sort_by: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(sort_by)}"
        return f"{aggregates[column]}({column}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    window_keys = [*keys, "_slice"] if sliced else keys
    offsets = {
        column: f"_start_{column}" if sliced else "NULL" for column in aggregates
    }
    if sliced:
        df = checkpointed(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        slice_aggs = df.groupBy(*window_keys).agg(
            *exprs(*(f"{agg}({name}) AS {name}" for name, agg in aggregates.items()))
        )
        offset_exprs = (
            f"{build_running_expr(column, keys, ['_slice'])} AS {name}"
            for column, name in offsets.items()
        )
        df = lookup(df, slice_aggs.selectExpr(*window_keys, *offset_exprs), window_keys)
    running_exprs = {
        f"{column}_before": _COMBINE_TEMPLATES[agg].format(
            offsets[column], build_running_expr(column, window_keys, order_by)
        )
        for column, agg in aggregates.items()
    }
    df = df.withColumns(named_exprs(**running_exprs))
    return df.drop("_slice", *offsets.values()) if sliced else df


def make_group_sum_transform(
    df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame, str, str], DataFrame]:
    """Return a function of (DataFrame, name, expression) that adds the expression's per-group sum to every row.

    Intended for iterative algorithms whose group sizes stay the same as in `df`. It uses a window
    if no group is oversized, and otherwise aggregates and joins back.
    """

    def sum_with_window(state: DataFrame, name: str, expression: str) -> DataFrame:
        return state.withColumn(
            name, F.expr(f"sum({expression}) OVER (PARTITION BY {', '.join(keys)})")
        )

    def sum_with_join(state: DataFrame, name: str, expression: str) -> DataFrame:
        state = staged(state)
        sums = state.groupBy(*keys).agg(*exprs(f"sum({expression}) AS {name}"))
        return lookup(state.drop(name), sums, keys)

    return (
        sum_with_window if _find_oversized_groups(df, keys) is None else sum_with_join
    )


def tiled_pairs(
    members: DataFrame,
    keys: Sequence[str],
    first_where: str = "true",
    side: int = _TILE_SIDE,
) -> DataFrame:
    """Self-join each group, pairing members that match `first_where` (``first``) with all others (``second``).

    `members` has the keys, ``member`` and the group size ``members``. The join is salted to split
    a large group into square tiles, which distributes its pairs across tasks.
    Each member is shuffled once for every `side` members in its group.
    """
    num_buckets = f"int(ceil(members / {side:d}))"
    salt = f"int(pmod(xxhash64(member), {num_buckets}))"
    all_salts = f"explode(sequence(0, {num_buckets} - 1))"
    left = members.filter(first_where).selectExpr(
        *keys, "member AS first", f"{salt} AS _row", f"{all_salts} AS _column"
    )
    right = members.selectExpr(
        *keys, "member AS second", f"{all_salts} AS _row", f"{salt} AS _column"
    )
    # The output is far larger than the input, so partitions must not be coalesced based on input size.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_row", "_column"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter("first != second").drop("_row", "_column")
