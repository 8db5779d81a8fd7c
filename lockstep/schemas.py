"""Schemas for the landed tables and trade files."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

US_TRADE_TYPES = {
    "buyer": "string",
    "issuer": "string",
    "ticker": "string",
    "trade_date": "date",
    "filing_date": "date",
    "price": "double",
    "price_min_from_note": "double",
    "price_max_from_note": "double",
    "shares": "double",
    "transaction_code": "string",
    "accession_url": "string",
    "xml_url": "string",
}
US_TRADE_COLUMNS = tuple(US_TRADE_TYPES)
US_TRADE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in US_TRADE_TYPES.items())

# Maps each canonical register column name to the CSV header written by the Swedish ingest.
FI_CSV_HEADERS = {
    "pub_date": "Publication date",
    "issuer": "Issuer",
    "buyer": "PDMR",
    "position": "Position",
    "associated": "Closely associated",
    "nature": "Nature",
    "instrument": "Instrument",
    "instrument_type": "Instrument type",
    "isin": "ISIN",
    "tx_date": "Transaction date",
    "volume": "Volume",
    "unit": "Unit",
    "price": "Price",
    "currency": "Currency",
    "status": "Status",
    "details": "Details",
}
FI_TRADE_COLUMNS = tuple(FI_CSV_HEADERS)

FLAG_TYPES = {
    "coordinated": "boolean",
    "coordinated_buyers": "bigint",
    "coord_span_abs": "double",
    "coord_span_pct": "double",
    "coord_basis": "string",
}
FLAG_COLUMNS = tuple(FLAG_TYPES)


def _build_raw_trade_schema(columns: Iterable[str]) -> str:
    return ", ".join(
        [
            "row_id bigint",
            *(f"{name} string" for name in columns),
            "loaded_at timestamp",
        ]
    )


TABLE_SCHEMAS = {
    "us_trades": _build_raw_trade_schema(US_TRADE_COLUMNS),
    "fi_trades": _build_raw_trade_schema(FI_TRADE_COLUMNS),
    "index_lines": "index_date date, line string",
    "index_files": "file_id bigint, file_name string, content binary",
    "responses": "url string, status int, content_type string, body string, fetched_at timestamp",
    "register_pages": "crawl_id bigint, page int, html string, fetched_at timestamp",
    "trade_files": "file_id bigint, market string, file_name string, content string",
    "owner_labels": "label_id bigint, owner_name string, owner_type string, reviewed_on date",
    "issuer_watches": "watch_id bigint, desk string, issuer_pattern string",
}


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a ValueError listing any required columns missing from the DataFrame."""
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise ValueError(f"{description} lack the columns: {', '.join(missing)}")


def deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    """Convert headers to column names, numbering case-insensitive duplicates: ``<text>``, ``<text> (2)``, etc."""
    name_counts = Counter()
    names = []
    for header in headers:
        name = header or "unnamed"
        name_counts[name.lower()] += 1
        names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name} ({name_counts[name.lower()]})"
        )
    return names
