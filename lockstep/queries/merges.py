"""Queries that build the persistent tables incrementally, as in production: historical loads, then the latest days."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.dates import to_utc_date
from lockstep.operators.register_pages import extract_register_rows
from lockstep.plans.merges import (
    last_flag_changes,
    merge_and_flag_us,
    merge_register_rows,
    merge_us_deliveries,
)
from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table
from lockstep.sources.workspace import make_staging_path

_INCREMENTAL_DAYS = 3


def us_trades_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the US loads into one table, keeping only the latest delivery of each filing."""
    store = TableStore(spark, output or make_staging_path(spark, "us-trades"))
    for batch in _split_by_load_time(
        read_table(spark, data_dir, "us_trades"), "loaded_at"
    ):
        merge_us_deliveries(store, batch)
    return store.read("trades")


def fi_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the crawls into one table of notices, with their current status and when they were seen."""
    store = TableStore(spark, output or make_staging_path(spark, "fi-register"))
    for batch in _split_by_load_time(
        read_table(spark, data_dir, "register_pages"), "fetched_at"
    ):
        merge_register_rows(store, extract_register_rows(batch))
    return store.read("notices")


def us_flags_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a stored flagged table with the last three days' loads, and return the changes."""
    store = TableStore(spark, output or make_staging_path(spark, "us-flagged"))
    for batch in _split_by_load_time(
        read_table(spark, data_dir, "us_trades"), "loaded_at"
    ):
        merge_and_flag_us(store, batch)
    changes = last_flag_changes(store)
    return changes.selectExpr(
        "row_id", "issuer", "filing_day", *FLAG_COLUMNS, "was_coordinated", "outcome"
    )


def _split_by_load_time(
    rows: DataFrame, load_time_col: str
) -> tuple[DataFrame, DataFrame]:
    cutoff_day_expr = (
        f"unix_date({to_utc_date(f'max({load_time_col})')}) - {_INCREMENTAL_DAYS - 1}"
    )
    cutoff_expr = f"timestamp_seconds({rows.selectExpr(f'coalesce({cutoff_day_expr}, 0) * 86400L').first()[0]})"
    return rows.filter(f"{load_time_col} < {cutoff_expr}"), rows.filter(
        f"{load_time_col} >= {cutoff_expr}"
    )
