"""Swedish ingest job: extract rows for the latest publication dates from crawled pages into a CSV directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.sql import identifier
from lockstep.operators.register_pages import (
    crawl_stops,
    latest_register_rows,
    rename_register_columns,
    select_pages,
)
from lockstep.operators.typed_trades import canonicalize_headers
from lockstep.options import RegisterOptions
from lockstep.schemas import FI_CSV_HEADERS
from lockstep.sources.csv_folders import read_trades_csv, write_trades_csv
from lockstep.sources.tables import write_table
from lockstep.sources.workspace import checkpointed

log = logging.getLogger(__name__)

_CSV_SCHEMA = "crawl_id bigint, page int, row_no int, " + ", ".join(
    f"{identifier(header)} {'date' if name == 'pub_date' else 'string'}"
    for name, header in FI_CSV_HEADERS.items()
)


def ingest_fi(
    pages: DataFrame,
    output: str,
    options: RegisterOptions = RegisterOptions(),
    stops: str | None = None,
) -> int:
    """Overwrite the CSV directory `output` with each crawl's latest rows and return the row count.

    If `stops` is set, also write a table to that path recording the page at which each crawl stopped.
    """
    page_rows = select_pages(pages, options)
    if stops:
        page_rows = checkpointed(page_rows)
    latest_rows = rename_register_columns(latest_register_rows(page_rows, options))
    rows_written = write_trades_csv(latest_rows, output)["rows_written"]
    if stops:
        write_table(crawl_stops(pages, page_rows, options), stops)
    log.info("Swedish ingest: %d rows saved to %s", rows_written, output)
    return rows_written


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `ingest_fi` with canonical column names and pub_date typed as a date."""
    return canonicalize_headers(read_trades_csv(spark, path, _CSV_SCHEMA))
