"""Shared readers that load and parse the raw tables for the queries."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators.ownership import extract_ownership, ownership_bodies
from lockstep.operators.typed_trades import typed_fi_trades, typed_us_trades
from lockstep.sources.tables import read_table


def read_typed_us_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the US trades and parse them into typed columns."""
    return typed_us_trades(read_table(spark, data_dir, "us_trades"))


def read_typed_fi_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Swedish register rows and parse them into typed columns."""
    return typed_fi_trades(read_table(spark, data_dir, "fi_trades"))


def read_raw_filings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the index lines and the raw responses."""
    return read_table(spark, data_dir, "index_lines"), read_table(
        spark, data_dir, "responses"
    )


def read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse every fetched ownership document, including those not listed in an index."""
    return extract_ownership(ownership_bodies(read_table(spark, data_dir, "responses")))
