"""Streaming jobs that process all available data and then stop. Reruns with the same output process only new data."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table, stream_table
from lockstep.sources.workspace import make_staging_path
from lockstep.streaming import flags, ingest


def stream_us_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest US filings as their index lines arrive, appending the filtered trades to a table."""
    output = output or make_staging_path(spark, "us-ingest-stream")
    lines = stream_table(spark, data_dir, "index_lines")
    ingest.stream_us_trades(
        lines, read_table(spark, data_dir, "responses"), output
    ).awaitTermination()
    return TableStore(spark, output).read("trades")


def stream_filing_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the index entry and response streams, switching to a preferred document when one arrives."""
    output = output or make_staging_path(spark, "document-stream")
    lines = stream_table(spark, data_dir, "index_lines")
    ingest.stream_documents(
        lines, stream_table(spark, data_dir, "responses"), output
    ).awaitTermination()
    return ingest.read_current_documents(TableStore(spark, output))


def stream_fi_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream register pages into a feed of new notices, deduplicated across overlapping crawls."""
    output = output or make_staging_path(spark, "fi-ingest-stream")
    ingest.stream_register_notices(
        stream_table(spark, data_dir, "register_pages"), output
    ).awaitTermination()
    return TableStore(spark, output).read("notices")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate responses by hour to monitor the throttling and fetch failures that cause missing filings."""
    output = output or make_staging_path(spark, "health-stream")
    # A stream keeps one state store per shuffle partition; with one row per hour, a few partitions are enough.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    ingest.stream_hourly_health(
        stream_table(session, data_dir, "responses"), output
    ).awaitTermination()
    return TableStore(spark, output).read("hours")


def stream_us_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of coordinated US buying and selling, retracting alerts invalidated by late rows."""
    output = output or make_staging_path(spark, "us-alert-stream")
    flags.stream_us_alerts(
        stream_table(spark, data_dir, "us_trades"), output
    ).awaitTermination()
    return TableStore(spark, output).read("alerts")


def stream_us_closed_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one final alert per coordinated US issuer-day after a grace period, storing late rows separately."""
    output = output or make_staging_path(spark, "us-final-stream")
    flags.run_final_us_alerts(stream_table(spark, data_dir, "us_trades"), output)
    return TableStore(spark, output).read("alerts")


def stream_fi_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of deduplicated, flagged Swedish buys as notices and their revisions arrive."""
    output = output or make_staging_path(spark, "fi-flag-stream")
    flags.stream_fi_buys(
        stream_table(spark, data_dir, "fi_trades"), output
    ).awaitTermination()
    buys = TableStore(spark, output).read("buys")
    return buys.selectExpr(
        "row_id",
        "issuer",
        "party",
        "pub_day",
        "price",
        "volume",
        "status",
        *FLAG_COLUMNS
    )
