"""Find each document's successor in global id order without an unpartitioned window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.llm.frames import set_aside, get_shuffle_partitions

_SORT_KEY = f"coalesce(bigint(doc_id), {-(1 << 63)}L)"
_RANGES_PER_TASK = 32


def with_next_values(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the next row in descending ``doc_id`` order. The last row wraps around to the first.

    Null ids sort last. Ties are broken by `columns` in descending order, and a single row is its own successor.
    Existing columns with these names are overwritten, others are preserved, and empty input gives empty output.

    Rows are range-partitioned on sampled id boundaries in a single shuffle. Only boundary rows are
    replicated, because the next higher range also needs them.
    """
    df, restore = set_aside(docs, "doc_id", *columns)
    boundaries = _sample_range_boundaries(
        df, _RANGES_PER_TASK * get_shuffle_partitions(docs)
    )
    boundary_array = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    probe = "below + shiftleft(1, bit)"
    bisect_step = f"(below, bit) -> if(get({boundary_array}, {probe} - 1) < {_SORT_KEY}, {probe}, below)"
    df = df.withColumns(
        named_exprs(
            home=f"aggregate(sequence({len(boundaries).bit_length()}, 0), 0, {bisect_step})"
        )
    )

    primary = "(home AS run, false AS is_guest)"
    replica = f"((home + 1) % {len(boundaries)} AS run, true AS is_guest)"
    replicated = df.selectExpr(
        "*",
        f"inline(if(get({boundary_array}, home) = {_SORT_KEY}, array({primary}, {replica}), array({primary})))",
    )
    window = f"PARTITION BY run ORDER BY is_guest DESC, doc_id, {', '.join(columns)}"
    next_exprs = {f"next_{name}": f"lag({name}) OVER ({window})" for name in columns}
    result = (
        replicated.repartition(get_shuffle_partitions(docs), "run")
        .withColumns(named_exprs(**next_exprs))
        .filter("NOT is_guest")
    )
    return restore(result, **{name: name for name in next_exprs})


def _sample_range_boundaries(df: DataFrame, max_samples: int) -> list[int]:
    """Return up to `max_samples` hash-sampled ids plus the maximum id, in ascending order."""
    buckets = df.selectExpr(f"{_SORT_KEY} AS key").groupBy(
        *aliased_exprs(lot=f"pmod(hash(key), {max_samples})")
    )
    samples = buckets.agg(
        *aliased_exprs(sampled="min_by(key, xxhash64(key))", largest="max(key)")
    ).collect()
    return sorted(
        {
            *(row.sampled for row in samples),
            max((row.largest for row in samples), default=0),
        }
    )
