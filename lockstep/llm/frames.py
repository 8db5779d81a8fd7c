"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lockstep.functions.sql import aliased_exprs, identifier
from lockstep.operators.graphs import connected_components
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import staged

# Document text as passed to Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT = "make_valid_utf8(coalesce(text, ''))"
SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

BatchFunction = Callable[..., Mapping[str, Sequence]]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices with a total size of at most `max_size`. Oversized rows get their own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + max_size,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def _apply_in_slices(
    batch_fn: BatchFunction,
    schema: pa.Schema,
    batches: Iterator[Sequence[pa.Array]],
    slice_size: int,
) -> Iterator[pa.RecordBatch]:
    """Apply `batch_fn` to slices of a task's batches, so its working memory scales with `slice_size`."""
    for columns in batches:
        is_list = pa.types.is_nested(columns[0].type)
        sizes = (
            (pc.list_value_length if is_list else pc.binary_length)(columns[0])
            .fill_null(0)
            .to_numpy()
        )
        for row_slice in slice_by_size(sizes, slice_size):
            results = batch_fn(*(column[row_slice] for column in columns))
            yield pa.record_batch(
                [pa.array(results[field.name], field.type) for field in schema], schema
            )
    # The Python worker outlives the task and would otherwise hold on to cached allocator memory while idle.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch byte limit if it is unset. The default 10,000 rows is too many for documents."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def with_computed_columns(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    input_exprs: Sequence[str] = (TEXT,),
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or overwrite the columns in `schema` using an Arrow UDF. Only `input_exprs` are serialized to Python.

    `batch_fn` takes one Arrow array per input and returns the new columns by name, with one value per row.
    The value lengths of the first input determine how many rows each call receives.
    """
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in _apply_in_slices(
            batch_fn, arrow_schema, (batch.flatten() for batch in batches), slice_size
        ):
            yield result.to_struct_array()

    input_struct = F.struct(
        *(
            F.expr(expr).alias(f"input_{index}")
            for index, expr in enumerate(input_exprs)
        )
    )
    passthrough_cols = [
        identifier(name)
        for name in df.columns
        if name.lower() not in spark_schema.names
    ]
    # The generator blocks predicate pushdown, so downstream filters do not duplicate the UDF call.
    return df.select(
        *passthrough_cols, F.inline_outer(F.array(compute_columns(input_struct)))
    )


def flat_map_batches(
    df: DataFrame,
    batch_fn: BatchFunction,
    schema: str,
    input_exprs: Sequence[str] = (TEXT,),
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Like `with_computed_columns`, but `batch_fn` may return any number of rows and input columns are dropped."""
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _apply_in_slices(
            batch_fn, arrow_schema, (batch.columns for batch in batches), slice_size
        )

    select_exprs = (
        f"{expr} AS input_{index}" for index, expr in enumerate(input_exprs)
    )
    return df.selectExpr(*select_exprs).mapInArrow(map_batches, schema)


def set_aside(
    df: DataFrame, *working_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Alias all columns except `working_cols` to avoid name collisions with an operator's internal columns.

    Also returns a function of (result_df, **exprs) that restores the original columns. Each named expression
    replaces the column with that name, or is appended if there is none.
    """
    aliases = {
        name: name if name.lower() in working_cols else f"aside_{index}"
        for index, name in enumerate(df.columns)
    }

    def restore_columns(result_df: DataFrame, **exprs: str) -> DataFrame:
        columns = {
            name.lower() if name.lower() in exprs else name: alias
            for name, alias in aliases.items()
        } | exprs
        return result_df.select(
            *(F.expr(expr).alias(name) for name, expr in columns.items())
        )

    select_exprs = (
        name if name == alias else f"{identifier(name)} AS {alias}"
        for name, alias in aliases.items()
    )
    return df.selectExpr(*select_exprs), restore_columns


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return a deterministic sample of up to `sample_size` rows, taking those with the smallest hashes of `key`."""
    normalized_hash = F.expr(f"pmod(xxhash64({key}), 1L << 53) / (1L << 53)")
    # Without the prefilter, every task would send its top `sample_size` rows to the task that applies the limit.
    return (
        df.where(normalized_hash < (2 * sample_size + 100) / max(df.count(), 1))
        .orderBy(normalized_hash)
        .limit(sample_size)
    )


def deduplicate_rows(df: DataFrame, filter_words: int = 1 << 20) -> DataFrame:
    """Deduplicate rows exactly, while avoiding a shuffle for most unique rows.

    Duplicate row hashes go into a Bloom filter of at most `filter_words` 64-bit words, which bounds the broadcast
    size. Rows that miss the filter are guaranteed unique. A saturated filter only causes more rows to be shuffled.
    """
    columns = list(map(identifier, df.columns))
    row_hash = f"xxhash64({', '.join(columns)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_exprs = f"pmod(_digest, {filter_words}) AS _word", f"{bitmask} AS _bits"
    hashed_df = df.selectExpr("*", f"{row_hash} AS _digest")
    duplicate_bits_df = (
        hashed_df.groupBy("_digest").count().where("count > 1").selectExpr(*bloom_exprs)
    )
    bloom_df = staged(
        duplicate_bits_df.groupBy("_word").agg(*aliased_exprs(_set="bit_or(_bits)"))
    )
    probed_df = hashed_df.selectExpr("*", *bloom_exprs).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    unique_df, candidates_df = (
        probed_df.where(f"(_set & _bits = _bits) IS {truth_value}")
        for truth_value in ("NOT TRUE", "TRUE")
    )
    return unique_df.select(*columns).union(candidates_df.select(*columns).distinct())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages too expensive to coalesce based on input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the (node, neighbour) edges with its component's smallest node as ``component_id``."""
    labels_df = connected_components(edges_df)
    component_ids_df = labels_df.groupBy("component").agg(
        *aliased_exprs(component_id="min(node)")
    )
    return lookup(labels_df, component_ids_df, ["component"]).drop("component")
