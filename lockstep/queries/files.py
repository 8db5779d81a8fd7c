"""Queries that validate, combine and flag user-supplied CSV files."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.sql import named_exprs
from lockstep.operators.trade_files import (
    validate_files,
    combine_files,
    extract_file_records,
    header_map,
    unusable_files,
)
from lockstep.plans.flagging import FlagPaths, flag_files
from lockstep.schemas import (
    FI_TRADE_COLUMNS,
    FLAG_COLUMNS,
    FLAG_TYPES,
    US_TRADE_COLUMNS,
)
from lockstep.sources.tables import (
    read_table,
    table_path,
    write_quarantine,
    write_table,
)
from lockstep.sources.workspace import checkpointed, make_staging_path


def csv_schema_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate that each file can be flagged, and quarantine invalid files with the reason."""
    validation_results = checkpointed(
        validate_files(read_table(spark, data_dir, "trade_files")).drop("records")
    )
    write_quarantine(
        unusable_files(validation_results),
        f"{output or make_staging_path(spark, 'file-check')}/quarantine",
    )
    return validation_results.selectExpr(
        "file_id",
        "market",
        "verdict",
        "column_count",
        "record_count",
        "short_records",
        "long_records",
        "missing_columns",
    )


def fi_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the English and Swedish headers of every register file to canonical column names."""
    return header_map(_files(spark, data_dir, "fi"))


def us_csv_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine US files with different schemas into one table, aligning columns by name."""
    records = combine_files(
        validate_files(_files(spark, data_dir, "us")), US_TRADE_COLUMNS
    )
    return write_table(
        records, f"{output or make_staging_path(spark, 'us-files')}/records"
    )


def fi_csv_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine register files with English, short or Swedish headers into one table."""
    records = combine_files(
        validate_files(_files(spark, data_dir, "fi")), FI_TRADE_COLUMNS
    )
    return write_table(
        records, f"{output or make_staging_path(spark, 'fi-files')}/records"
    )


def us_flag_files_in_place(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each US file independently, updating a working copy in place, and return the resulting records."""
    output = output or make_staging_path(spark, "us-files")
    working_copy_path = table_path(output, "trade_files")
    write_table(
        _files(spark, data_dir, "us"),
        FlagPaths(table_path(data_dir, "trade_files"), working_copy_path).target(spark),
    )
    flag_files(spark, "us", FlagPaths(working_copy_path, in_place=True))
    records = extract_file_records(
        validate_files(_files(spark, output, "us")), [*US_TRADE_COLUMNS, *FLAG_COLUMNS]
    )
    return records.withColumns(
        named_exprs(
            **{name: f"{data_type}({name})" for name, data_type in FLAG_TYPES.items()}
        )
    )


def fi_flag_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag each register file independently using its available columns, and write the flagged files."""
    flagged_path = table_path(
        output or make_staging_path(spark, "fi-files"), "trade_files"
    )
    return flag_files(
        spark, "fi", FlagPaths(table_path(data_dir, "trade_files"), flagged_path)
    )


def _files(spark: SparkSession, data_dir: str, market: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_files").filter(f"market = '{market}'")
