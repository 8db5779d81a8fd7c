"""US ingest jobs: export the latest days to CSV, backfill a date range, and load the index archive."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.urls import filing_year
from lockstep.operators.catalogue import StoredCatalogue
from lockstep.operators.filing_index import (
    ENTRY_COLUMNS,
    decode_index_files,
    index_entries,
    split_index_lines,
)
from lockstep.operators.recency import (
    MAX_LOOKBACK_DAYS,
    filter_date_range,
    filter_index_dates,
    latest_index_days,
)
from lockstep.operators.skew import lookup
from lockstep.operators.us_trades import ParsedFilings, listed_filings
from lockstep.options import FilingOptions, require
from lockstep.sources.csv_folders import write_trades_csv
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_raw_files, write_quarantine, write_table
from lockstep.sources.workspace import checkpointed, observe_metrics, staged

log = logging.getLogger(__name__)

# Store metadata key that holds a backfill's starting store version until the backfill completes.
_UNFINISHED_MARKER = "unfinished_since"


@dataclass(frozen=True)
class IngestCounts:
    """Counts of owner-transactions scanned by an ingest and kept after filtering."""

    scanned: int
    kept: int


@dataclass
class _IndexDayDigest:
    """A checksum of all inputs to an index day's trades, and the catalogue partitions that hold its documents."""

    digest: int = 0
    periods: set[str] = field(default_factory=set)


def ingest_us(
    lines: DataFrame,
    responses: DataFrame,
    output: str,
    days: int = 1,
    as_of: date | None = None,
    options: FilingOptions = FilingOptions(),
    max_lookback: int = MAX_LOOKBACK_DAYS,
) -> dict[str, IngestCounts]:
    """Overwrite the CSV folder `output` with the filtered trades of the latest index days.

    Malformed documents are written to the table ``<output>_quarantine``. Returns counts keyed by ISO date,
    with the overall counts under "total".
    """
    index_days = [
        row.index_date
        for row in latest_index_days(lines, days, as_of, max_lookback).collect()
    ]
    if not index_days:
        log.warning("No daily index within %d days", max_lookback)
    filings = ParsedFilings.of(
        filter_index_dates(lines, index_days), responses, options
    )
    write_quarantine(filings.malformed(), f"{output.rstrip('/')}_quarantine")
    write_trades_csv(filings.trades().drop("index_date"), output)

    report = {day.isoformat(): IngestCounts(0, 0) for day in sorted(index_days)}
    daily_counts = filings.daily_counts().collect()
    report |= {
        day.isoformat(): IngestCounts(scanned, kept)
        for day, scanned, kept in daily_counts
    }
    report["total"] = IngestCounts(
        sum(row.scanned for row in daily_counts), sum(row.kept for row in daily_counts)
    )
    for day, counts in report.items():
        log.info("US ingest, %s: %d scanned, %d kept", day, counts.scanned, counts.kept)
    return report


def backfill_us(
    lines: DataFrame,
    responses: DataFrame,
    path: str,
    start: date,
    end: date | None = None,
    options: FilingOptions = FilingOptions(),
    redo: bool = False,
    days_per_commit: int = 31,
    trust_fetch_times: bool = False,
) -> DataFrame:
    """Ingest one index day, or an inclusive range, into the store at `path`, and return the store's trades.

    Each day is a partition, recorded with a digest of its entries and the versions of their selected documents.
    A rerun overwrites only the partitions whose digest has changed, regardless of which response was added or
    replaced, so the result matches a clean run. Days are committed in batches of `days_per_commit`.

    Only the parts of the archive that the range depends on are read. They are cached in a `StoredCatalogue` at
    ``<path>/catalogue``, so each response is parsed once and its trades are retained if it is removed from the
    archive. With `redo`, the catalogue and all days in the range are rebuilt.
    """
    require(days_per_commit >= 1, "days_per_commit must be at least 1")
    lines = filter_date_range(lines, start, end or start)
    store = TableStore(lines.sparkSession, path)
    store.pin(options=options)
    catalogue = StoredCatalogue(
        lines.sparkSession, f"{path}/catalogue", trust_fetch_times=trust_fetch_times
    )
    entries, index_days, years = _stage_entries(lines, options)
    selected_docs = staged(
        catalogue.refresh_for(entries, responses, options, rebuild=redo, years=years)
    )

    digests = _digests_by_day(index_days, entries, selected_docs, catalogue.fetched_in)
    stored_digests = store.notes.setdefault("digests", {})
    stale_days = sorted(
        day
        for day in digests
        if redo or str(digests[day].digest) != stored_digests.get(day.isoformat())
    )
    days_with_entries = {day for day in digests if digests[day].periods}
    store.notes.setdefault(_UNFINISHED_MARKER, store.version)

    # Initialise a new store with empty tables even if there are no days to ingest.
    while stale_days or not store.version:
        batch_days, stale_days = (
            stale_days[:days_per_commit],
            stale_days[days_per_commit:],
        )
        batch_entries = filter_index_dates(entries, batch_days)
        batch_docs = (
            selected_docs
            if days_with_entries.issubset(batch_days)
            else lookup(selected_docs, batch_entries, ["accession_url"], "semi")
        )
        periods = {period for day in batch_days for period in digests[day].periods}
        filings = ParsedFilings.assembled(
            batch_entries, batch_docs, catalogue.parsed(batch_docs, periods), options
        )
        store.replace(
            "trades",
            filings.trades(),
            "string(index_date)",
            [day.isoformat() for day in batch_days],
        )
        quarantine_new_documents(store, filings.malformed())
        stored_digests.update(
            {day.isoformat(): str(digests[day].digest) for day in batch_days}
        )
        if not stale_days:
            del store.notes[_UNFINISHED_MARKER]
        store.commit()
        log.info(
            "US backfill: committed %d days, %d to go", len(batch_days), len(stale_days)
        )
    return store.read("trades")


def repair_us(
    lines: DataFrame,
    responses: DataFrame,
    path: str,
    start: date,
    end: date | None = None,
    **how: object,
) -> DataFrame:
    """Rerun `backfill_us` after a refetch, and return the trades with each filing's repair outcome.

    ``earlier_xml_url`` is the filing's previous source document. The ``outcome`` is "recovered" if it had none,
    "kept" if the same document is still used, and "replaced" otherwise. After an interrupted run, the baseline
    is still the snapshot from the last completed run.
    """
    store = TableStore(lines.sparkSession, path)
    baseline_store = TableStore(
        lines.sparkSession, path, store.notes.get(_UNFINISHED_MARKER, store.version)
    )
    trades = backfill_us(lines, responses, path, start, end, **how)
    previous_urls = (
        baseline_store.read("trades", like=trades)
        .groupBy("accession_url")
        .agg(*aliased_exprs(earlier_xml_url="min(xml_url)"))
    )
    outcome_expr = "nvl2(earlier_xml_url, if(earlier_xml_url = xml_url, 'kept', 'replaced'), 'recovered')"
    return lookup(trades, previous_urls, ["accession_url"], "left").withColumns(
        named_exprs(outcome=outcome_expr)
    )


def _stage_entries(
    lines: DataFrame, options: FilingOptions
) -> tuple[DataFrame, list[date], list[str]]:
    """Return the staged index entries, distinct index days and filing years from a single scan of `lines`."""
    lines, line_metrics = observe_metrics(
        lines, days="collect_set(if(line != '', string(index_date), NULL))"
    )
    entries, entry_metrics = observe_metrics(
        listed_filings(lines, options),
        years=f"collect_set({filing_year('accession_url')})",
    )
    entries = staged(entries)
    return (
        entries,
        [date.fromisoformat(day) for day in line_metrics.get["days"]],
        entry_metrics.get["years"],
    )


def _digests_by_day(
    days: list[date], entries: DataFrame, selected_docs: DataFrame, period_expr: str
) -> dict[date, _IndexDayDigest]:
    """Compute an order-independent digest of each day's entries and selected documents."""
    grouped_entries = lookup(entries, selected_docs, ["accession_url"], "left").groupBy(
        "index_date", *aliased_exprs(period=period_expr)
    )
    digest_expr = "sum(cast(xxhash64(date_filed, accession_url, xml_url, version) AS decimal(28, 0)))"
    digests = {day: _IndexDayDigest() for day in days}
    for day, period, digest in grouped_entries.agg(
        *aliased_exprs(digest=digest_expr)
    ).collect():
        digests[day].digest += int(digest)
        digests[day].periods.add(period)
    return digests


def quarantine_new_documents(store: TableStore, malformed_docs: DataFrame) -> None:
    """Append malformed documents to the store's quarantine table, skipping those already in it."""
    quarantined_docs = store.read("quarantine", like=malformed_docs)
    store.append(
        "quarantine",
        malformed_docs.join(quarantined_docs.select("xml_url"), "xml_url", "anti").hint(
            "rebalance"
        ),
    )


def read_filing_index(
    spark: SparkSession, paths: Sequence[str], quarantine_path: str
) -> DataFrame:
    """Read raw daily index files into a DataFrame of index lines for downstream jobs.

    Files that are corrupt or have no date in their name are written to `quarantine_path` with the reason.
    """
    decoded_files = decode_index_files(read_raw_files(spark, *paths))
    reason_expr = (
        "CASE WHEN damaged THEN 'damaged' WHEN index_date IS NULL THEN 'undated' END"
    )
    content_expr = f"if({reason_expr} IS NULL, NULL, content) AS content"
    decoded_files = checkpointed(
        decoded_files.selectExpr(
            "* EXCEPT (content)", f"{reason_expr} AS reason", content_expr
        )
    )
    invalid_files = decoded_files.filter("reason IS NOT NULL").selectExpr(
        "file_name", "reason", "content"
    )
    write_quarantine(invalid_files, quarantine_path)
    if invalid_count := invalid_files.count():
        log.warning(
            "%d index files cannot be read, so their filings are missing; see %s",
            invalid_count,
            quarantine_path,
        )
    return split_index_lines(decoded_files.filter("reason IS NULL"))


def load_index_archive(
    files: DataFrame, output: str, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Parse raw index files into the table ``<output>/filings``, partitioned by index day, and return it.

    Corrupt files are written to ``<output>/quarantine`` with their raw content.
    """
    decoded_files = decode_index_files(files)
    decoded_files = checkpointed(
        decoded_files.selectExpr(
            "* EXCEPT (content)", "if(damaged, content, NULL) AS content"
        )
    )
    write_quarantine(
        decoded_files.filter("damaged").selectExpr("file_id", "file_name", "content"),
        f"{output}/quarantine",
    )
    entries = index_entries(split_index_lines(decoded_files), options)
    filings = entries.selectExpr("file_id", "line_no", "index_date", *ENTRY_COLUMNS)
    return write_table(filings, f"{output}/filings", index_date="index_date")
