"""Trade CSV: UTF-8, a header in every file, and quotes doubled inside quoted fields.

Text survives a write and a read exactly. An empty field is null, and ``""`` is the empty string.
"""

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lockstep.functions.csv_text import parse_csv_fields, csv_header
from lockstep.functions.numbers import format_plain_number
from lockstep.functions.sql import exprs, identifier, literals, named_exprs
from lockstep.schemas import deduplicate_column_names
from lockstep.sources.csv_splits import read_csv_records
from lockstep.sources.folders import recover_pending_publish, publish
from lockstep.sources.workspace import staged

_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
# The reader turns this text into null. Left at its default, it would do so to the empty string.
_NULL_SENTINEL = "\uffff no value \uffff"
# Small row groups let many tasks read what one has written. Text packs much tighter in Zstandard than in Snappy.
_ROW_GROUP_BYTES = 4 << 20
_STAGE_OPTIONS = {"parquet.block.size": str(_ROW_GROUP_BYTES), "compression": "zstd"}
# Fewer bytes of CSV than this may all fit in one row group.
_SMALL_INPUT_BYTES = 16 << 20
_RECORDS_PER_CHUNK = 4096
# Parsing in splits is about so many times the work of parsing a file from its beginning.
_SPLIT_COST_FACTOR = 10
# A cautious figure for how many bytes of CSV one byte of the staged table stands for.
_COMPRESSION_RATIO = 6


def read_trades_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """A CSV file or folder, as text columns unless a schema is given.

    The files of a folder must share their header. A short record is filled up with nulls. A record
    with more fields than the header fails the job, since its values would be misplaced or lost.
    """
    recover_pending_publish(spark, path)
    if schema:
        return _build_csv_reader(spark).csv(path, schema, mode="FAILFAST")
    header = _read_header(spark, path)
    columns = deduplicate_column_names(header)
    # Spark can compare each file's header with the names only if none had to be changed.
    reader = _build_csv_reader(spark).options(
        enforceSchema=columns != header, columnNameOfCorruptRecord="_misfit"
    )
    return _fail_on_extra_fields(
        reader.csv(path, _build_schema_with_corrupt_record(columns))
    )


def stage_trades_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    read_once: bool = False,
) -> DataFrame:
    """The same, parsed once into a Parquet table, for a job that reads the rows several times.

    Spark's reader gives each file to one task, since quoted fields may hold line breaks. Where one large file
    would keep the rest of the cluster waiting, the files are parsed in splits instead, with the same result.
    Either way the table has small row groups, so all further work is shared without shuffling the records again.
    Only an input too small for that is dealt out, in runs that keep their order.

    A job that will `read_once` needs the table only to share its work, and gets none if the files do that as well.
    """
    recover_pending_publish(spark, path)
    files = spark.read.format("binaryFile").load(path)
    sizes = files.selectExpr(
        "nvl(max(length), 0)", "nvl(sum(length), 0)", "every(endswith(path, '.csv'))"
    )
    largest, total, uncompressed = sizes.first()
    if _is_worth_splitting(spark, largest, total):
        return staged(_read_in_splits(spark, path, schema), **_STAGE_OPTIONS)
    rows = read_trades_csv(spark, path, schema)
    if read_once and uncompressed and _are_files_balanced(spark, largest, total):
        return rows
    if total >= _SMALL_INPUT_BYTES:
        return staged(rows, **_STAGE_OPTIONS)
    numbered = rows.selectExpr(
        "struct(*) AS record", "monotonically_increasing_id() AS place"
    )
    dealt = numbered.selectExpr("*", f"place DIV {_RECORDS_PER_CHUNK} AS run").hint(
        "rebalance", "run"
    )
    return staged(dealt.sortWithinPartitions("place").select("record.*"))


def write_trades_csv(rows: DataFrame, path: str, *measures: str) -> dict[str, int]:
    """Create or replace a CSV folder, which may be the one the rows are read from.

    The header is written even without rows. Returns ``rows_written`` and the named aggregate
    `measures`, counted while writing.
    """
    counts = Observation()
    numbers = {
        name: format_plain_number(identifier(name))
        for name, kind in rows.dtypes
        if kind == "double"
    }
    text = rows.observe(
        counts, *exprs("count(*) AS rows_written", *measures)
    ).withColumns(named_exprs(**numbers))
    writer = text.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_DIALECT
    )
    publish(rows.sparkSession, path, writer.csv)
    return counts.get


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        multiLine=True, enforceSchema=False, nullValue=_NULL_SENTINEL, **_DIALECT
    )


def _read_header(spark: SparkSession, path: str) -> list[str | None]:
    return list(_build_csv_reader(spark).csv(path, header=False).first() or ())


def _build_schema_with_corrupt_record(columns: list[str]) -> StructType:
    """Text columns, and ``_misfit`` for the whole of a record that has more or fewer fields."""
    return StructType(
        [StructField(name, StringType()) for name in [*columns, "_misfit"]]
    )


def _fail_on_extra_fields(rows: DataFrame) -> DataFrame:
    too_long = f"size({csv_header('_misfit')}) >= {len(rows.columns)}"
    refusal = (
        "raise_error(concat('A record has more fields than the header: ', _misfit))"
    )
    return rows.filter(f"if({too_long}, {refusal}, true)").drop("_misfit")


def _get_scan_settings(spark: SparkSession) -> tuple[int, int]:
    """The most bytes that a task should read, and the fewest tasks that should share a scan."""
    limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return limit, int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )


def _are_files_balanced(spark: SparkSession, largest: int, total: int) -> bool:
    """Whether no file holds more than a task could get of the staged table: its share, give or take a row group."""
    limit, tasks = _get_scan_settings(spark)
    return largest <= min(
        total / tasks + _COMPRESSION_RATIO * _ROW_GROUP_BYTES,
        _COMPRESSION_RATIO * limit,
    )


def _is_worth_splitting(spark: SparkSession, largest: int, total: int) -> bool:
    """Whether one task would need longer for the largest file than all tasks for all splits. No content is read."""
    limit, tasks = _get_scan_settings(spark)
    if tasks <= _SPLIT_COST_FACTOR:
        return False
    return largest > max(limit, _SPLIT_COST_FACTOR * total / tasks)


def _read_in_splits(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """The rows of `read_trades_csv`, with the same field parser and the same refusals."""
    if schema:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        header, options = fields.names, {"mode": "FAILFAST"}
    else:
        header = _read_header(spark, path)
        fields = _build_schema_with_corrupt_record(deduplicate_column_names(header))
        options = {"columnNameOfCorruptRecord": "_misfit"}
    found, expected = (
        f"transform({names}, name -> lower(name))"
        for names in (
            parse_csv_fields("record"),
            f"array({literals(name or '' for name in header)})",
        )
    )
    refusal = "raise_error(concat('A file has another header than expected: ', record))"
    records = read_csv_records(spark, path).filter(
        f"if(is_header, if({found} = {expected}, false, {refusal}), true)"
    )
    options |= _DIALECT | {"header": "false", "nullValue": _NULL_SENTINEL}
    # Later filters cannot pass a generator, so they do not parse the record again.
    rows = records.select(
        F.inline(F.array(F.from_csv("record", fields.toDDL(), options)))
    )
    return rows if schema else _fail_on_extra_fields(rows)
