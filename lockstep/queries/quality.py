"""Data quality checks on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics import quality
from lockstep.analytics.register import compare_revisions
from lockstep.functions.sql import aliased_exprs
from lockstep.operators.filing_index import audit_index_lines
from lockstep.operators.us_trades import ParsedFilings
from lockstep.queries.inputs import (
    read_parsed_documents,
    read_raw_filings,
    read_typed_fi_trades,
    read_typed_us_trades,
)
from lockstep.sources.tables import read_table, write_quarantine, write_table
from lockstep.sources.workspace import make_staging_path


def index_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the Form 4 index lines that the ingest accepts and rejects, and quarantine the rejected lines."""
    audited_lines = audit_index_lines(read_table(spark, data_dir, "index_lines"))
    rejected_lines = audited_lines.filter("verdict != 'accepted'")
    write_quarantine(
        rejected_lines,
        f"{output or make_staging_path(spark, 'index-audit')}/quarantine",
    )
    return audited_lines.groupBy("index_date", "verdict").agg(
        *aliased_exprs(line_count="count(*)", distinct_lines="count(DISTINCT line)")
    )


def filings_to_refetch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the work list for the next crawl: indexed filings with no parseable document, and the reason."""
    lines, responses = read_raw_filings(spark, data_dir)
    unparseable_filings = quality.find_unparseable_filings(
        ParsedFilings.of_all(lines, responses), responses
    )
    return write_table(
        unparseable_filings,
        f"{output or make_staging_path(spark, 'refetch')}/work_list",
    )


def note_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of prices extracted from notes, using transactions that also have an explicit price."""
    return quality.measure_note_price_errors(read_parsed_documents(spark, data_dir))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and unparseable values that prevent trades from being flagged, by market and month."""
    us_report, fi_report = (
        quality.profile_field_quality(
            read_table(spark, data_dir, f"{market}_trades"), market
        )
        for market in ("us", "fi")
    )
    return us_report.unionByName(fi_report)


def us_repeated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate US trades caused by amendments, repeated entries or overlapping loads."""
    return quality.find_duplicate_trades(read_typed_us_trades(spark, data_dir))


def us_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped US prices, since a single outlier can prevent a whole group from being flagged."""
    return quality.find_price_outliers(read_typed_us_trades(spark, data_dir))


def fi_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each Revised register row to the History row it most likely replaces, and return the differences."""
    return compare_revisions(read_typed_fi_trades(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between trade and disclosure in each market."""
    return quality.summarize_disclosure_delays(
        read_typed_us_trades(spark, data_dir), read_typed_fi_trades(spark, data_dir)
    )
