"""Streaming ingestion of index lines, responses and register pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lockstep.functions.dates import period_label, register_day
from lockstep.functions.sql import aliased_exprs
from lockstep.functions.urls import filing_year
from lockstep.operators import filing_documents as documents
from lockstep.operators.catalogue import StoredCatalogue
from lockstep.operators.filing_index import index_entries
from lockstep.operators.register_pages import extract_register_rows
from lockstep.operators.skew import lookup
from lockstep.operators.us_trades import ParsedFilings
from lockstep.options import FilingOptions
from lockstep.plans.us_ingest import quarantine_new_documents
from lockstep.schemas import FI_TRADE_COLUMNS
from lockstep.sources.store import TableStore, partitions_of
from lockstep.sources.workspace import checkpointed
from lockstep.streaming.sink import start_store_sink


def stream_us_trades(
    lines: DataFrame,
    responses: DataFrame,
    path: str,
    options: FilingOptions = FilingOptions(),
    period: str = "month",
    every: str | None = None,
) -> StreamingQuery:
    """Append filtered trades for incoming index lines to "trades" and malformed documents to "quarantine".

    Responses are loaded into a `StoredCatalogue` at ``<path>/catalogue`` when the stream starts. Micro-batches
    read responses only from the catalogue, so they also pick up any later `refresh` while the stream runs.
    """
    catalogue_path = f"{path}/catalogue"
    StoredCatalogue(lines.sparkSession, catalogue_path, period).refresh(
        responses, options
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(options=options, period=period)
        filings = ParsedFilings.in_catalogue(
            batch_df, StoredCatalogue(store.spark, catalogue_path, period), options
        )
        store.append("trades", filings.trades(), period_label("index_date", period))
        quarantine_new_documents(store, filings.malformed())

    return start_store_sink(lines, path, process_batch, every)


def stream_documents(
    lines: DataFrame,
    responses: DataFrame,
    path: str,
    options: FilingOptions = FilingOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Track the best document for each listed filing across two streams. Query with `read_current_documents`.

    Listings, index pages and documents may arrive in any order. Join state is stored in "listings" and
    "addresses", without response bodies. Links are buffered in "links" until the target file arrives, and
    documents in "candidates" until their filing is listed. Batch writes are append-only, including those to
    "documents"; partition compaction removes superseded documents and buffered rows that have since matched.
    """
    listings = index_entries(lines, options).select("accession_url")
    events = listings.unionByName(
        documents.extract_response_metadata(responses), allowMissingColumns=True
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(options=options)
        batch_df = checkpointed(batch_df)
        links = documents.filing_links(batch_df)
        ownership_urls = documents.ownership_urls(batch_df)
        linked_candidates = _join_incrementally(
            store,
            ("links", links),
            ("addresses", ownership_urls),
            "xml_url",
            documents.linked_candidates,
        )
        candidates = documents.standard_name_candidates(batch_df).unionByName(
            linked_candidates
        )
        new_listings = batch_df.select("accession_url").dropna().distinct()
        listed_candidates = _join_incrementally(
            store,
            ("candidates", candidates),
            ("listings", new_listings),
            "accession_url",
            _filter_listed_candidates,
        )
        store.append(
            "documents",
            _select_best_candidates(listed_candidates),
            filing_year("accession_url"),
        )
        store.compact("documents", lambda df, year: _select_best_candidates(df))

    return start_store_sink(events, path, process_batch, every)


def read_current_documents(store: TableStore) -> DataFrame:
    """Return the best document for each filing from a store written by `stream_documents`."""
    return _select_best_candidates(store.read("documents")).drop("preference")


def _join_incrementally(
    store: TableStore,
    left: tuple[str, DataFrame],
    right: tuple[str, DataFrame],
    join_key: str,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return this batch's new matches on `join_key`. Each side is a (state table name, new rows) pair.

    All right rows are stored, but only unmatched left rows are. Only the batch's year partitions are read.
    """
    (left_table, new_left), (right_table, new_right), year_expr = (
        left,
        right,
        filing_year(join_key),
    )
    new_left = checkpointed(new_left)
    new_right = store.append(right_table, new_right, year_expr)
    years = partitions_of(
        new_left.select(join_key).union(new_right.select(join_key)), year_expr
    )
    all_right = store.read(right_table, years)
    buffered_left = store.read(left_table, years, like=new_left)
    store.append(left_table, lookup(new_left, all_right, [join_key], "anti"), year_expr)
    store.compact(
        left_table,
        lambda df, partition: lookup(
            df, store.read(right_table, [partition]), [join_key], "anti"
        ),
    )
    return join_fn(new_left, all_right).unionByName(join_fn(buffered_left, new_right))


def _filter_listed_candidates(candidates: DataFrame, listings: DataFrame) -> DataFrame:
    return lookup(candidates, listings, ["accession_url"], "semi")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    agg_exprs = aliased_exprs(
        choice="min(struct(preference, xml_url, found_by, fetched_at))"
    )
    return (
        candidates.groupBy("accession_url")
        .agg(*agg_exprs)
        .select("accession_url", "choice.*")
    )


def stream_register_notices(
    pages: DataFrame, path: str, period: str = "month", every: str | None = None
) -> StreamingQuery:
    """Append rows from incoming pages to "notices", deduplicated across batches on all sixteen trade columns."""
    pub_period = period_label("pub_day", period)

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(period=period)
        notices = (
            extract_register_rows(batch_df).selectExpr(*FI_TRADE_COLUMNS).distinct()
        )
        notices = checkpointed(
            notices.selectExpr("*", f"{register_day('pub_date')} AS pub_day")
        )
        existing_notices = store.read(
            "notices", partitions_of(notices, pub_period), like=notices
        )
        store.append(
            "notices",
            lookup(
                notices, existing_notices, FI_TRADE_COLUMNS, "anti", nulls_match=True
            ),
            pub_period,
        )

    return start_store_sink(pages, path, process_batch, every)


def stream_hourly_health(
    responses: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of usable, not-found, transient-error and other responses per UTC hour in "hours".

    The state is one row per hour, small enough to need no watermark, so late responses are never dropped.
    """
    hour_expr = "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600)"
    counts = responses.groupBy(*aliased_exprs(hour_start=hour_expr)).agg(
        *aliased_exprs(
            response_count="count(*)",
            usable_xml=f"count_if({documents.IS_USABLE_XML})",
            not_found="count_if(status = 404)",
            transient_errors=f"count_if({documents.IS_TRANSIENT_ERROR})",
        )
    )
    hourly_counts = counts.selectExpr(
        "*", "response_count - usable_xml - not_found - transient_errors AS others"
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.replace("hours", batch_df)

    return start_store_sink(
        hourly_counts, path, process_batch, every, output_mode="complete"
    )
