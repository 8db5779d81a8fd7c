"""US filing queries: extract trades from daily indexes and landed responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics.replay import replay_daily_runs
from lockstep.operators import filing_documents as documents
from lockstep.operators import ownership
from lockstep.operators.amendments import apply_amendments, link_amendments
from lockstep.operators.filing_index import build_index_calendar, index_entries
from lockstep.operators.flagging import flag_us
from lockstep.operators.us_trades import ParsedFilings
from lockstep.options import BUY_AND_SELL_CODES, FilingOptions
from lockstep.plans.daily import filings_to_flags
from lockstep.plans.us_ingest import backfill_us, ingest_us, load_index_archive
from lockstep.queries.inputs import read_parsed_documents, read_raw_filings
from lockstep.schemas import US_TRADE_SCHEMA
from lockstep.sources.csv_folders import read_trades_csv
from lockstep.sources.tables import read_table, write_quarantine, write_table
from lockstep.sources.workspace import checkpointed, make_staging_path, staged

_LOOKBACK_DAYS = 3
PERMISSIVE_FILING_OPTIONS = FilingOptions(
    BUY_AND_SELL_CODES, ten_percent_only=False, keep_otc=True
)


def index_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Form 4 entries in the daily indexes, with their folder and index page URLs."""
    return index_entries(read_table(spark, data_dir, "index_lines"))


def index_files_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archive of raw, optionally gzipped index files into a table of Form 4 entries."""
    return load_index_archive(
        read_table(spark, data_dir, "index_files"),
        output or make_staging_path(spark, "index"),
    )


def index_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which daily indexes exist, their URLs, and which days the next ingest will process."""
    return build_index_calendar(
        read_table(spark, data_dir, "index_lines"), _LOOKBACK_DAYS
    )


def index_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the XML links on each filing's index page as absolute URLs, and whether each has landed."""
    responses = read_table(spark, data_dir, "responses")
    return documents.mark_landed(
        documents.extract_xml_links(documents.extract_response_metadata(responses)),
        responses,
    )


def filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed filing's document by a conventional file name or through its index page."""
    index_lines, responses = read_raw_filings(spark, data_dir)
    resolved_df = documents.resolve_all_documents(index_entries(index_lines), responses)
    return resolved_df.selectExpr("accession_url", "xml_url", "found_by", "listings")


def ownership_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse all landed ownership XML into one nested table and quarantine malformed documents."""
    output = output or make_staging_path(spark, "documents")
    parsed_df = checkpointed(read_parsed_documents(spark, data_dir))
    write_quarantine(ownership.malformed_documents(parsed_df), f"{output}/quarantine")
    return write_table(
        parsed_df.drop("malformed_text"), f"{output}/documents"
    ).selectExpr(
        "xml_url",
        "well_formed",
        "issuer",
        "ticker",
        "period_of_report",
        "remarks",
        "owners",
        "transactions",
    )


def footnote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every footnote with the price or price range extracted from its text."""
    return ownership.extract_note_prices(
        ownership.document_footnotes(read_parsed_documents(spark, data_dir)),
        "note_text",
    )


def owner_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all documents into one row per transaction and owner, filling missing prices from notes."""
    return ownership.expand_owner_transactions(read_parsed_documents(spark, data_dir))


def owner_name_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every reporting owner's name as corporate, individual or neither."""
    owner_names = (
        read_parsed_documents(spark, data_dir)
        .selectExpr("explode(owners.name) AS owner_name")
        .dropna()
    )
    classified_df = ownership.classify_owner_names(
        owner_names.groupBy("owner_name").count(), "owner_name"
    )
    return classified_df.selectExpr(
        "owner_name", "is_corporate", "is_individual", "count AS mentions"
    )


def us_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records the US ingest scans and those remaining after each filter, per index day and in total."""
    index_lines, responses = read_raw_filings(spark, data_dir)
    return ParsedFilings.of_all(index_lines, responses).funnel(index_lines)


def us_ingest_latest_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest purchases by corporate ten-percent owners from the latest three index days."""
    trades_path = f"{output or make_staging_path(spark, 'us-ingest')}/trades"
    ingest_us(*read_raw_filings(spark, data_dir), trades_path, _LOOKBACK_DAYS)
    return read_trades_csv(spark, trades_path, US_TRADE_SCHEMA)


def us_ingest_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill buys and sells for all index days and tickers, excluding individual owners."""
    index_lines, responses = read_raw_filings(spark, data_dir)
    return backfill_us(
        index_lines,
        responses,
        output or make_staging_path(spark, "us-backfill"),
        date.min,
        date.max,
        PERMISSIVE_FILING_OPTIONS,
    )


def us_filings_to_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and flag buys and sells from the latest three index days in one restartable run."""
    run_folder = output or make_staging_path(spark, "us-daily")
    return filings_to_flags(
        *read_raw_filings(spark, data_dir),
        run_folder,
        _LOOKBACK_DAYS,
        filings=FilingOptions(BUY_AND_SELL_CODES),
    )


def us_filings_to_directional_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like `us_filings_to_flags`, but for any ticker and ownership stake, flagging buys and sells separately."""
    run_folder = output or make_staging_path(spark, "us-daily")
    return filings_to_flags(
        *read_raw_filings(spark, data_dir),
        run_folder,
        _LOOKBACK_DAYS,
        filings=PERMISSIVE_FILING_OPTIONS,
        direction="both",
    )


def us_daily_run_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily job on point-in-time data, reporting detected, missed and false-positive groups."""
    replay_df = replay_daily_runs(
        *read_raw_filings(spark, data_dir),
        _LOOKBACK_DAYS,
        FilingOptions(BUY_AND_SELL_CODES),
    )
    return replay_df.withColumnRenamed("day", "filing_date")


def us_amendment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each amendment to the single filing it corrects, keeping unmatched amendments in the result."""
    return link_amendments(ParsedFilings.of_all(*read_raw_filings(spark, data_dir)))


def us_apply_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace amended transactions with their corrections to avoid double counting, then flag the result."""
    return flag_us(
        staged(
            apply_amendments(ParsedFilings.of_all(*read_raw_filings(spark, data_dir)))
        )
    )
