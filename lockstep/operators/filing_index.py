"""Parse the daily index of US filings: split raw files into lines and extract the Form 4 entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.dates import compact_day
from lockstep.functions.decoders import gunzip
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.text import extract, matches, substitute
from lockstep.functions.urls import (
    FILING_FOLDER,
    accession_url,
    daily_index_url,
    index_page_url,
)
from lockstep.operators.frames import with_column_once
from lockstep.operators.recency import MAX_LOOKBACK_DAYS, latest_index_days
from lockstep.options import FilingOptions

ENTRY_COLUMNS = ("form_type", "company_name", "cik", "date_filed", "txt_path")


def _entry_pattern(min_cik_digits: int) -> str:
    """Build the entry regex: form 4 or 4/..., company, CIK, date and path, separated by 2+ whitespace characters.

    Separators use possessive quantifiers to limit backtracking on malformed lines. A blank company name
    appears as one wide separator.
    """
    separator = r"\s{2,}+"
    form_and_company = rf"(4(?:/\w+)?)(?:{separator}([^\n]*?\S){separator}|\s{{5,}}+)"
    cik = f"[0-9]{{{min_cik_digits:d},10}}"
    return rf"(?U)^{form_and_company}({cik}){separator}([0-9]{{8}}){separator}({FILING_FOLDER}\.txt)\s*+\z"


def _is_entry(min_cik_digits: int) -> str:
    # The prefix check is cheap and is pushed down to the Parquet scan.
    return (
        f"(startswith(line, '4') AND {matches('line', _entry_pattern(min_cik_digits))})"
    )


def decode_index_files(files: DataFrame) -> DataFrame:
    """Add each raw file's index_date and Latin-1 decoded text, and flag corrupt files as ``damaged``.

    Gzip is detected by magic bytes, regardless of the filename. A corrupt file has null text.
    """
    is_gzip = "substring(content, 1, 2) <=> X'1F8B'"
    decompressed = files.withColumn(
        "_inflated", gunzip(F.expr(f"if({is_gzip}, content, NULL)"))
    )
    return decompressed.withColumns(
        named_exprs(
            index_date=compact_day(
                extract("file_name", r"^form\.([0-9]{8})\.idx(?:\.gz)?\z")
            ),
            damaged=f"{is_gzip} AND _inflated IS NULL",
            text=f"decode(if({is_gzip}, _inflated, content), 'ISO-8859-1')",
        )
    ).drop("_inflated")


def split_index_lines(decoded: DataFrame) -> DataFrame:
    """Return one row per line of each decoded file, numbered from 1."""
    lines = decoded.selectExpr(
        "file_id",
        "index_date",
        r"posexplode(split(text, r'\r?\n')) AS (position, line)",
    )
    return lines.selectExpr("file_id", "position + 1 AS line_no", "index_date", "line")


def filter_form_type(
    lines: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Keep the lines that are complete entries for Form 4 or one of its amendments."""
    return lines.filter(_is_entry(options.min_cik_digits))


def index_entries(
    lines: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Parse each Form 4 line into its five fields and the URLs of its folder and index page."""
    delimited_fields = substitute(
        "line", _entry_pattern(options.min_cik_digits), "$1\n$2\n$3\n$4\n$5"
    )
    form, company, cik, date_filed, path = (f"_fields[{i}]" for i in range(5))
    return (
        with_column_once(
            filter_form_type(lines, options),
            "_fields",
            rf"split({delimited_fields}, '\n')",
        )
        .withColumns(
            named_exprs(
                form_type=form,
                company_name=company,
                cik=cik,
                date_filed=compact_day(date_filed),
                txt_path=path,
            )
        )
        .withColumns(
            named_exprs(accession_url=accession_url("txt_path", options.archive_url))
        )
        .withColumns(named_exprs(index_url=index_page_url("accession_url")))
        .drop("line", "_fields")
    )


def audit_index_lines(
    lines: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Return the lines that look like Form 4 entries, each with a verdict of 'accepted', 'short_cik' or 'malformed'."""
    verdict = f"""CASE
        WHEN {_is_entry(options.min_cik_digits)} THEN 'accepted'
        WHEN {_is_entry(1)} THEN 'short_cik'
        ELSE 'malformed'
    END"""
    return lines.filter(matches("line", r"(?U)^\s*+4(?:[/\s]|\z)")).withColumns(
        named_exprs(verdict=verdict)
    )


def build_index_calendar(
    lines: DataFrame,
    num_days: int,
    max_lookback: int = MAX_LOOKBACK_DAYS,
    options: FilingOptions = FilingOptions(),
) -> DataFrame:
    """Return one row per calendar day in the landed range, with its index URL, counts and whether it is selected."""
    daily_counts = lines.groupBy("index_date").agg(
        *aliased_exprs(
            line_count="count_if(line != '')",
            entries=f"count_if({_is_entry(options.min_cik_digits)})",
        )
    )
    date_range = lines.selectExpr(
        "min(index_date) AS first_day", "max(index_date) AS last_day"
    )
    selected = latest_index_days(lines, num_days, max_lookback=max_lookback).selectExpr(
        "*", "true AS selected"
    )
    return (
        date_range.selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day_no"
        )
        .selectExpr("date_from_unix_date(day_no) AS index_date")
        .join(daily_counts, "index_date", "left")
        .join(selected, "index_date", "left")
        .selectExpr(
            "index_date",
            f"{daily_index_url('index_date', options.archive_url)} AS daily_url",
            "coalesce(line_count, 0) AS line_count",
            "coalesce(entries, 0) AS entries",
            "coalesce(line_count, 0) > 0 AS available",
            "selected IS NOT NULL AS selected",
        )
    )
