"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lockstep.queries.sql import load_sql_statements
from lockstep.schemas import TABLE_SCHEMAS

LANDED_AT = datetime(2025, 8, 12, 12, tzinfo=UTC)
SQL = load_sql_statements()

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with a landing table's schema. IDs default to the row number, other values to null."""
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id, **row} for row_id, row in enumerate(records, 1)],
        schema,
    )


def make_df(spark: SparkSession, table_name: str, records: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from records using a landing table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def append_records(data_dir: Path, table_name: str, records: Iterable[dict]) -> None:
    """Append records to a table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, records),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read all records from a table without using Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_records(df.selectExpr(*columns))),
        key=_row_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                conn.register(path.stem, pq.read_table(path))
        return pa.table(conn.sql(statement)).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match, ignoring order. Doubles use a tolerance because summation order affects rounding."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0]), set(actual[0]) ^ set(expected[0])
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: _row_sort_key(row[name] for name in columns)
        )

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected), strict=True):
        mismatches = {
            name: (row[name], expected_row[name])
            for name in columns
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"found and expected differ in {mismatches} of {row}"


def _row_sort_key(row: Iterable) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
