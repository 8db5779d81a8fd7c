"""Joins optimized for wide rows with a low match rate against a materialized table.

A small table is broadcast, which avoids a shuffle. For a larger table, a bitmap of its join key hashes is broadcast
instead, sized to fit the session's broadcast threshold. Only rows whose bit is set are shuffled for the exact join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.operators.skew import lookup

# Each bitmap row holds a 64-bit word and its index.
_WORD_BYTES = 16


def exceeds_broadcast_limit(table: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and the materialized table exceeds its threshold. Scans no data."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return _WORD_BYTES <= _broadcast_limit(table) < int(str(size_bytes))


def matching_rows(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join keys exist in `table`, which must be unique on those keys."""
    table = table.select(*keys)
    if not exceeds_broadcast_limit(table):
        return lookup(rows, table, keys, "semi")
    # Use an inner join: Spark would push a semi-join below the bitmap filter and shuffle every row.
    return lookup(_filter_by_bitmap(rows, table, keys, may_match=True), table, keys)


def sparse_lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left `lookup` in which rows that cannot match bypass the join."""
    if not exceeds_broadcast_limit(table):
        return lookup(rows, table, keys, "left")
    joined = lookup(
        _filter_by_bitmap(rows, table, keys, may_match=True), table, keys, "left"
    )
    return joined.unionByName(
        _filter_by_bitmap(rows, table, keys, may_match=False), allowMissingColumns=True
    )


def prefiltered_inner_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner `lookup`, dropping rows that cannot match before the join."""
    if exceeds_broadcast_limit(table):
        rows = _filter_by_bitmap(rows, table, keys, may_match=True)
    return lookup(rows, table, keys)


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _filter_by_bitmap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], *, may_match: bool
) -> DataFrame:
    """Return the rows whose bit is set (a superset of the matches) if `may_match`, otherwise the remaining rows."""
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * (_broadcast_limit(table) // _WORD_BYTES)}L)"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = table.groupBy(*aliased_exprs(_word=word_index)).agg(
        *aliased_exprs(_bits=f"bit_or({bit_mask})")
    )
    joined = rows.withColumns(named_exprs(_word=word_index)).join(
        bitmap.hint("broadcast"), "_word", "left"
    )
    return joined.filter(
        f"((coalesce(_bits, 0L) & {bit_mask}) != 0) = {may_match}"
    ).drop("_word", "_bits")
