"""Queries that parse and ingest trades from crawled Swedish register pages."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators.register_pages import extract_register_rows, page_date_spans
from lockstep.options import RegisterOptions
from lockstep.plans.daily import ingest_markets, pages_to_flags
from lockstep.plans.fi_ingest import ingest_fi, read_register_csv
from lockstep.queries.inputs import read_raw_filings
from lockstep.sources.tables import read_table
from lockstep.sources.workspace import make_staging_path

_FOREST_AND_STEEL = RegisterOptions(days=5, issuer="skog|stål")


def register_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the result table of every crawled page into rows with aligned columns."""
    return extract_register_rows(read_table(spark, data_dir, "register_pages")).drop(
        "fetched_at"
    )


def register_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each crawled page's range of publication dates, and where each crawl breaks off."""
    return page_date_spans(read_table(spark, data_dir, "register_pages"))


def fi_ingest_latest_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the rows from each crawl's latest three publication days."""
    return _ingest(spark, data_dir, output, RegisterOptions(days=3))


def fi_ingest_issuer_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the rows of forestry and steel companies from each crawl's latest five publication days."""
    return _ingest(spark, data_dir, output, _FOREST_AND_STEEL)


def fi_ingest_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume the ingest of every crawl from page 3, and record where each stopped."""
    return _ingest(
        spark,
        data_dir,
        output,
        RegisterOptions(days=3, start_page=3),
        record_stops=True,
    )


def fi_pages_to_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest crawled pages and flag each crawl's buys in one restartable run."""
    pages = read_table(spark, data_dir, "register_pages")
    return pages_to_flags(
        pages, output or make_staging_path(spark, "fi-daily"), RegisterOptions(days=3)
    )


def fi_issuer_search_to_sell_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the latest rows of forestry and steel companies, and flag coordinated selling."""
    pages = read_table(spark, data_dir, "register_pages")
    return pages_to_flags(
        pages,
        output or make_staging_path(spark, "fi-daily"),
        _FOREST_AND_STEEL,
        direction="sell",
    )


def ingest_both_markets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the US ingest followed by the Swedish ingest, and return a summary of each output."""
    output = output or make_staging_path(spark, "ingest")
    pages = read_table(spark, data_dir, "register_pages")
    return ingest_markets(
        *read_raw_filings(spark, data_dir), pages, f"{output}/us", f"{output}/fi"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    options: RegisterOptions,
    record_stops: bool = False,
) -> DataFrame:
    trades_path = f"{output or make_staging_path(spark, 'fi-ingest')}/from_page_{options.start_page}"
    ingest_fi(
        read_table(spark, data_dir, "register_pages"),
        trades_path,
        options,
        f"{trades_path}_stops" if record_stops else None,
    )
    return read_register_csv(spark, trades_path)
