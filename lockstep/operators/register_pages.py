"""Parse crawled result pages of the Swedish register into trade rows.

Windows in this module are partitioned by crawl, and each partition covers at most ``max_pages`` pages.
"""

from pyspark.sql import DataFrame

from lockstep.functions.alignment import align_cells, column_positions
from lockstep.functions.dates import register_day
from lockstep.functions.decoders import decode_entities
from lockstep.functions.headers import PAGE_ALIASES, canonical_header
from lockstep.functions.html_tables import mark_tables, extract_table_rows
from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.functions.text import IGNORE_CASE, is_valid_pattern, matches
from lockstep.operators.frames import with_column_once
from lockstep.options import RegisterOptions, require
from lockstep.schemas import FI_CSV_HEADERS, FI_TRADE_COLUMNS


def _extract_rows_outer(pages: DataFrame, thousands: str) -> DataFrame:
    """Like `extract_register_rows`, but an empty page yields one row with a null row_no."""
    # Markup makes up most of a page, so strip it before the deduplication shuffle.
    marked = pages.withColumns(named_exprs(html=mark_tables("html")))
    deduplicated = marked.dropDuplicates(["crawl_id", "page"]).withColumn(
        "html", decode_entities("html")
    )
    tables = with_column_once(
        deduplicated, "table", extract_table_rows("html", "publication date")
    )
    headers_expr = f"transform(get(table, 0), header -> {canonical_header('header', PAGE_ALIASES)})"
    with_headers = tables.withColumns(named_exprs(names=headers_expr))
    with_positions = with_column_once(
        with_headers, "positions", column_positions("names", FI_TRADE_COLUMNS)
    )
    rows = with_positions.selectExpr(
        "*", "posexplode_outer(slice(table, 2, size(table))) AS (place, cells)"
    )

    cells = align_cells("cells", "positions", FI_TRADE_COLUMNS)
    for name in ("volume", "price"):
        without_separators = f"replace({cells[name]}, {literal(thousands)})"
        cells[name] = (
            f"if({matches(without_separators, '[^-0-9,.]')}, {cells[name]}, {without_separators})"
        )
    columns = (f"{cell} AS {name}" for name, cell in cells.items())
    return rows.selectExpr(
        "crawl_id", "page", "place + 1 AS row_no", *columns, "fetched_at"
    )


def extract_register_rows(pages: DataFrame, thousands: str = ",") -> DataFrame:
    """Extract the rows of each page's result table as strings, with canonical column names.

    The result table is the first one with a publication date column. Pages are deduplicated per crawl.
    The `thousands` separator is stripped from purely numeric volumes and prices.
    """
    return _extract_rows_outer(pages, thousands).filter("row_no IS NOT NULL")


def page_date_spans(
    pages: DataFrame, max_pages: int = RegisterOptions.max_pages
) -> DataFrame:
    """Return each page's row count, publication date range, and whether it is reachable from page 1."""
    rows = _extract_rows_outer(pages, "").withColumns(
        named_exprs(day=register_day("pub_date"))
    )
    page_stats = rows.groupBy("crawl_id", "page").agg(
        *aliased_exprs(
            row_count="count(row_no)",
            undated_rows="count(row_no) - count(day)",
            min_date="min(day)",
            max_date="max(day)",
        )
    )
    page_bucket = f"floor((page - 1L) / {max_pages:d})"
    running_nonempty_count = f"count_if(row_count > 0) OVER (PARTITION BY crawl_id, {page_bucket} ORDER BY page)"
    return page_stats.withColumns(
        named_exprs(reachable=f"{page_bucket} = 0 AND {running_nonempty_count} = page")
    )


def select_pages(pages: DataFrame, options: RegisterOptions) -> DataFrame:
    """Return the rows in each crawl's page range, stopping at the first missing or empty page."""
    first_page = options.start_page
    last_page = options.start_page + options.max_pages - 1
    rows = extract_register_rows(
        pages.filter(f"page BETWEEN {first_page:d} AND {last_page:d}"),
        options.thousands,
    )
    # Only non-empty pages are ranked, so after the first gap a page's rank no longer matches its position.
    ranked = rows.withColumns(
        named_exprs(_rank="dense_rank() OVER (PARTITION BY crawl_id ORDER BY page)")
    )
    return ranked.filter(f"_rank = page - {first_page - 1:d}").drop("_rank")


def crawl_stops(
    pages: DataFrame, rows_read: DataFrame, options: RegisterOptions
) -> DataFrame:
    """Return the number of pages read and the page to resume from for each crawl."""
    crawls = pages.selectExpr("crawl_id", "int(NULL) AS page").unionByName(
        rows_read.selectExpr("crawl_id", "page")
    )
    resume_pages = crawls.groupBy("crawl_id").agg(
        *aliased_exprs(
            stopped_at_page=f"coalesce(max(page) + 1, {options.start_page:d})"
        )
    )
    return resume_pages.withColumns(
        named_exprs(pages_read=f"stopped_at_page - {options.start_page:d}")
    )


def latest_publication_days(df: DataFrame, days: int) -> DataFrame:
    """Parse pub_date as a date and keep the rows from each crawl's latest `days` publication dates."""
    parsed = df.withColumns(named_exprs(pub_date=register_day("pub_date")))
    ranked = parsed.withColumns(
        named_exprs(
            _rank="dense_rank() OVER (PARTITION BY crawl_id ORDER BY pub_date DESC)"
        )
    )
    return ranked.filter(f"_rank <= {days:d} AND pub_date IS NOT NULL").drop("_rank")


def filter_issuer(df: DataFrame, pattern: str | None) -> DataFrame:
    """Filter to rows whose issuer contains a case-insensitive match for the regular expression.

    Raises ValueError eagerly if the pattern is invalid.
    """
    if not pattern:
        return df
    is_valid = (
        df.sparkSession.range(0, 1, 1, 1)
        .selectExpr(is_valid_pattern(literal(pattern)))
        .first()[0]
    )
    require(is_valid, f"Invalid issuer pattern: {pattern!r}")
    return df.filter(matches("issuer", IGNORE_CASE + pattern))


def sort_by_publication(df: DataFrame) -> DataFrame:
    """Sort each crawl's rows newest first. Each crawl is already in one partition, so no shuffle is needed."""
    return df.sortWithinPartitions(
        ["crawl_id", "pub_date", "page", "row_no"], ascending=[True, False, True, True]
    )


def latest_register_rows(rows_read: DataFrame, options: RegisterOptions) -> DataFrame:
    """Filter and sort the output of `select_pages` for ingestion. Dates are selected before the issuer filter."""
    latest = latest_publication_days(rows_read.drop("fetched_at"), options.days)
    return sort_by_publication(filter_issuer(latest, options.issuer))


def rename_register_columns(df: DataFrame) -> DataFrame:
    """Rename the columns to the short English headers used in the ingest CSV."""
    return df.withColumnsRenamed(FI_CSV_HEADERS)
