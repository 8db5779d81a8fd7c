"""Data quality checks for issues that cause trades to be dropped, left unflagged or double-counted."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day, month_start, register_day, to_utc_date
from lockstep.functions.numbers import decimal_number, locale_number
from lockstep.functions.parties import is_named
from lockstep.functions.sql import aliased_exprs, all_present, literal, named_exprs
from lockstep.functions.text import is_blank
from lockstep.functions.urls import filing_folder
from lockstep.operators.coordination import price_tolerance
from lockstep.operators.filing_documents import IS_TRANSIENT_ERROR
from lockstep.operators.frames import select_once, union_batches
from lockstep.operators.medians import aggregate_with_median
from lockstep.operators.ownership import explode_transactions, impute_note_prices
from lockstep.operators.skew import transform_by_group_size, lookup
from lockstep.operators.us_trades import ParsedFilings
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed

# Fields used for flagging, mapped to their parser (None if the field needs no parsing).
_FIELD_PARSERS: Mapping[str, Mapping] = {
    "us": {
        "buyer": None,
        "issuer": None,
        "trade_date": iso_day,
        "filing_date": iso_day,
        "price": decimal_number,
        "shares": decimal_number,
        "transaction_code": None,
    },
    "fi": {
        "buyer": None,
        "issuer": None,
        "pub_date": register_day,
        "tx_date": register_day,
        "price": locale_number,
        "volume": locale_number,
        "nature": None,
        "currency": None,
        "isin": None,
    },
}


def profile_field_quality(raw_df: DataFrame, market: str) -> DataFrame:
    """Count missing and unparseable values in a market's raw string rows, by load month and field."""
    field_stats = []
    for name, parser in _FIELD_PARSERS[market].items():
        missing_count = f"count_if({is_blank(name)})"
        unparseable_count = (
            f"count(*) - count({parser(name)}) - {missing_count}" if parser else "0L"
        )
        field_stats.append(
            f"struct('{name}' AS field, count(*) AS row_count, {missing_count} AS missing, {unparseable_count} AS unreadable)"
        )
    return (
        raw_df.groupBy(*aliased_exprs(load_month=month_start(to_utc_date("loaded_at"))))
        .agg(*aliased_exprs(fields=f"array({', '.join(field_stats)})"))
        .selectExpr(f"{literal(market)} AS market", "load_month", "inline(fields)")
    )


def find_duplicate_trades(trades_df: DataFrame) -> DataFrame:
    """Find duplicate US trades and classify them as repeated across filings, across loads or within one load."""
    trade_keys = ["party", "issuer", "trade_day", "code", "price", "shares"]

    def count_duplicates(df: DataFrame, distinct_template: str) -> DataFrame:
        filing_count = distinct_template.format("accession_url")
        load_count = distinct_template.format("loaded_at")
        agg_exprs = aliased_exprs(
            first_row_id="min(row_id)",
            copies="count(*)",
            filings=filing_count,
            loads=load_count,
        )
        return df.groupBy(*trade_keys).agg(*agg_exprs).filter("copies > 1")

    day_keys = ["issuer", "trade_day"]
    valid_df = trades_df.filter(f"{is_named('party')} AND {all_present(day_keys)}")
    # Most trades have a single row, so two count(DISTINCT) aggregates would just triple the shuffle. Use them
    # only for skewed issuer-days, where a trade may have too many duplicates for one task.
    duplicates_df = transform_by_group_size(
        valid_df.selectExpr(*trade_keys, "row_id", "accession_url", "loaded_at"),
        day_keys,
        lambda regular_df: count_duplicates(
            regular_df.repartition("party", *day_keys), "bigint(size(collect_set({})))"
        ),
        lambda skewed_df: count_duplicates(skewed_df, "count(DISTINCT {})"),
    )
    cause = "CASE WHEN filings > 1 THEN 'several_filings' WHEN loads > 1 THEN 'reloaded' ELSE 'within_load' END"
    return duplicates_df.selectExpr(
        "first_row_id",
        "party",
        *day_keys,
        "copies",
        "filings",
        "loads",
        f"{cause} AS cause",
    )


def find_price_outliers(
    trades_df: DataFrame, factor: float = 5, min_prices: int = 5
) -> DataFrame:
    """Find US trades priced at least `factor` times above or below their issuer's monthly median.

    Zero-price grants are excluded. Issuer-months with fewer than `min_prices` positive prices are skipped.
    """
    keys = ["issuer", "month"]
    parsed_df = select_once(trades_df, "row_id", "issuer", "trade_day", "price")
    priced_df = parsed_df.withColumns(
        named_exprs(month=month_start("trade_day"))
    ).filter(f"price != 0 AND {all_present(keys)}")
    positive_df = priced_df.filter("price > 0").selectExpr(*keys, "price")
    monthly_stats_df = aggregate_with_median(
        positive_df, keys, "price", "count(*) AS prices"
    )
    return (
        lookup(priced_df, monthly_stats_df.filter(f"prices >= {min_prices:d}"), keys)
        .selectExpr(
            "row_id",
            "issuer",
            "trade_day",
            "price",
            "median_price AS month_median",
            "price / median_price AS ratio",
        )
        .filter(f"ratio >= {literal(factor)} OR ratio <= {literal(1 / factor)}")
    )


def summarize_disclosure_delays(us_df: DataFrame, fi_df: DataFrame) -> DataFrame:
    """Summarize days from trade to disclosure by market and month, with exact percentiles from a histogram."""

    def compute_delays(
        df: DataFrame, market: str, trade_date_col: str, report_date_col: str
    ) -> DataFrame:
        return select_once(df, trade_date_col, report_date_col).selectExpr(
            f"'{market}' AS market",
            f"{month_start(report_date_col)} AS report_month",
            f"datediff({report_date_col}, {trade_date_col}) AS delay",
        )

    delays_df = compute_delays(us_df, "us", "trade_day", "filing_day").unionByName(
        compute_delays(fi_df, "fi", "tx_day", "pub_day")
    )
    histogram_df = (
        delays_df.filter("delay IS NOT NULL")
        .groupBy("market", "report_month", "delay")
        .count()
    )
    partition_by = "PARTITION BY market, report_month"
    valid_count = "if(delay >= 0, count, NULL)"
    cumulative_df = histogram_df.withColumns(
        named_exprs(
            reached=f"sum({valid_count}) OVER ({partition_by} ORDER BY delay)",
            valid=f"sum({valid_count}) OVER ({partition_by})",
        )
    )
    percentiles = {
        f"p{pct}_days": f"min(if(reached * 100 >= valid * {pct}, delay, NULL))"
        for pct in (50, 95)
    }
    return cumulative_df.groupBy("market", "report_month").agg(
        *aliased_exprs(
            trades="sum(count)",
            negative_delays="sum(if(delay < 0, count, 0))",
            mean_days=f"sum(delay * {valid_count}) / sum({valid_count})",
            **percentiles,
            max_days="max(if(delay >= 0, delay, NULL))",
        )
    )


def find_unparseable_filings(
    filings: ParsedFilings, responses_df: DataFrame
) -> DataFrame:
    """Return indexed filings that have no well-formed ownership document, with the failure reason."""
    entries_df = filings.entries.selectExpr("accession_url", "index_date")
    fetched_df = responses_df.selectExpr(
        f"{filing_folder('url')} AS accession_url", f"{IS_TRANSIENT_ERROR} AS transient"
    )
    selected_df = filings.chosen.selectExpr("accession_url", "true AS is_chosen")
    parsed_df = filings.documents.selectExpr("accession_url", "well_formed")
    reason = """CASE
        WHEN count(transient) = 0 THEN 'not_fetched'
        WHEN count(is_chosen) = 0 THEN 'unresolved'
        WHEN count(well_formed) = 0 THEN 'other_document'
        WHEN NOT bool_or(well_formed) THEN 'malformed'
    END"""
    return (
        union_batches(entries_df, fetched_df, selected_df, parsed_df)
        .groupBy("accession_url")
        .agg(
            *aliased_exprs(
                reason=reason,
                response_count="count(transient)",
                transient_error="count_if(transient) > 0",
                first_listed="min(index_date)",
            )
        )
        .filter("first_listed IS NOT NULL AND reason IS NOT NULL")
    )


def measure_note_price_errors(
    documents_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Compare footnote prices with stated prices for transactions that have both, by origin and rule."""
    transactions_df = explode_transactions(documents_df).withColumns(
        named_exprs(stated=decimal_number("transaction.price"))
    )
    errors_df = (
        impute_note_prices(transactions_df.filter("stated > 0"), wanted="true")
        .filter("price_rule IS NOT NULL")
        .selectExpr(
            "origin",
            "price_rule",
            f"abs(price_avg - stated) <= {price_tolerance('stated', options)} AS is_close",
            "abs(price_avg - stated) / stated AS relative_error",
        )
    )
    keys = ["origin", "price_rule"]
    summary_df = aggregate_with_median(
        checkpointed(errors_df),
        keys,
        "relative_error",
        "count(*) AS transactions",
        "count_if(is_close) AS within_tolerance",
    )
    return summary_df.selectExpr(
        *keys, "transactions", "within_tolerance", "median_relative_error"
    )
