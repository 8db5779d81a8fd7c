"""Read landed Parquet tables in batch or streaming mode, and write job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.sql import identifier, named_exprs
from lockstep.schemas import TABLE_SCHEMAS
from lockstep.sources.folders import FileSystem, publish

# A filtered scan can skip only whole pages, and by default a page has up to 20,000 rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .selectExpr(*_get_declared_columns(name))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files: int | None = None,
    max_bytes: int | None = 1 << 40,
) -> DataFrame:
    """Stream a landed table's files, oldest first, limiting each micro-batch by `max_files` if set, else `max_bytes`."""
    # By default Spark skips files over a week older than the newest one, which could drop a copied backlog.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    path = table_path(data_dir, name)
    if not FileSystem(spark, path).is_folder(path):
        # The streaming source accepts a single file only as a glob pattern, so wrap the name in braces.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(path).selectExpr(*_get_declared_columns(name))


def _get_declared_columns(name: str) -> list[str]:
    """Return the declared column names, excluding partition columns Spark infers from key=value folders."""
    return [column.split()[0] for column in TABLE_SCHEMAS[name].split(", ")]


def read_raw_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read binary files as rows of file_id, file_name and content, matching the ``index_files`` schema."""
    files = spark.read.format("binaryFile").load(list(paths))
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "content",
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    rebalance: bool = True,
    cluster_by: Sequence[str] = (),
    **partition_exprs: str,
) -> None:
    """Write a new Parquet folder, partitioned by the named expressions.

    Rebalancing keeps the file count per partition low and splits skewed partitions across tasks. Disable it when
    the rows span only a few partitions, so that every task writes, and later reads, its own share.
    Each file is sorted by the `cluster_by` columns, so that filters on them can skip non-matching pages.
    """
    if partition_exprs:
        rows = rows.withColumns(named_exprs(**partition_exprs))
        if rebalance:
            rows = rows.hint("rebalance", *partition_exprs)
    writer = rows.write
    if cluster_by:
        writer = rows.sortWithinPartitions(*partition_exprs, *cluster_by).write.options(
            **_SMALL_PAGE_OPTIONS
        )
    writer.partitionBy(*partition_exprs).parquet(path)


def write_table(rows: DataFrame, path: str, **partition_exprs: str) -> DataFrame:
    """Create or replace a Parquet table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    publish(
        spark, path, lambda temp_path: write_parquet(rows, temp_path, **partition_exprs)
    )
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*map(identifier, rows.columns))
    )


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write invalid rows to a quarantine table, rebalancing so that a large scan does not produce many small files."""
    publish(rows.sparkSession, path, rows.hint("rebalance").write.parquet)
