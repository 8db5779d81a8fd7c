"""Read records from large CSV files in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. However, each line either preserves
the quote state, toggles it, or sets it to a fixed value, and the same holds for a whole split. One small summary
row per split is therefore enough to derive every split's starting state. Continuation lines are then reassigned
to the split where their record began, and each split is assembled into records independently.
"""

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.csv_text import ends_within_quotes
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import staged


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``record`` of a CSV file or folder as raw text, with ``is_header`` marking the first in each file.

    Lines end in LF or CRLF. If a file's first line ends in CRLF, quoted CRLFs are normalized to LF. Empty lines
    between records are skipped, a quote inside an unquoted field is a literal, and an unclosed quote extends to
    the end of the file. The text is shuffled once, and record order is preserved within each split.
    """
    lines = _read_lines_with_quote_state(spark, path)
    lines = lookup(lines, staged(_get_split_start_states(lines)), ["file", "split"])
    is_continuation = "starts_quoted AND (first_close IS NULL OR place <= first_close)"
    lines = lines.selectExpr(
        *("file", "split", "place", "line", "flips", "settles", "is_crlf"),
        f"if({is_continuation}, begun_in, split) AS home",
        "place <=> header_place AS is_header",
    )
    split_window = "PARTITION BY file, home ORDER BY split, place"
    record_index_expr = f"count_if(NOT coalesce(settles, flips)) OVER ({split_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    records = (
        _accumulate_quote_state(lines, split_window)
        .withColumns(named_exprs(number=record_index_expr))
        .groupBy("file", "home", "number", "is_crlf")
        .agg(
            *aliased_exprs(
                lines="sort_array(collect_list((split, place, line))).line",
                is_header="bool_or(is_header)",
            )
        )
        .withColumns(named_exprs(text=r"array_join(lines, '\n')"))
        .sortWithinPartitions("file", "home", "number")
    )
    record_expr = r"if(is_crlf, regexp_replace(text, '\r(?=\n|\\z)', ''), text)"
    return records.selectExpr(f"{record_expr} AS record", "is_header").filter(
        "record != ''"
    )


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their position (``place``) and quote state transition: toggle (``flips``) or set (``settles``)."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        r"value NOT IN ('', '\r') AS is_filled",
        r"endswith(value, '\r') AS ends_in_cr",
        f"{ends_within_quotes('value', starts_within=False)} AS opens",
        f"{ends_within_quotes('value', starts_within=True)} AS stays_open",
    )
    transitions = named_exprs(
        flips="opens AND NOT stays_open", settles="if(opens = stays_open, opens, NULL)"
    )
    # Stage the lines: split sizes depend on available cores, so a second scan might split and number them differently.
    return staged(lines.withColumns(transitions).drop("opens", "stays_open"))


def _accumulate_quote_state(df: DataFrame, window_spec: str) -> DataFrame:
    """Make ``flips`` and ``settles`` cumulative over the window. A non-null ``settles`` takes precedence."""
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    df = df.withColumns(named_exprs(flips=f"count_if(flips) {running_window} % 2 = 1"))
    return df.withColumns(
        named_exprs(
            settles=f"(last(settles != flips) IGNORE NULLS {running_window}) != flips"
        )
    )


def _get_split_start_states(lines: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field (``starts_quoted``).

    If it does, ``begun_in`` is the split where the open record began and ``first_close`` is the line where it ends.
    """
    lines = _accumulate_quote_state(lines, "PARTITION BY file, split ORDER BY place")
    splits = lines.groupBy("file", "split").agg(
        *aliased_exprs(
            effect="max_by((flips, settles), place)",
            first_close="min(place) FILTER (WHERE NOT coalesce(settles, NOT flips))",
            first_filled="min(place) FILTER (WHERE is_filled)",
            is_crlf="min_by(ends_in_cr, place)",
        )
    )
    file_window = "PARTITION BY file ORDER BY split"
    splits = _accumulate_quote_state(splits.select("*", "effect.*"), file_window)
    splits = splits.withColumns(
        named_exprs(
            starts_quoted=f"lag(coalesce(settles, flips), 1, false) OVER ({file_window})"
        )
    )
    record_start_split = "if(starts_quoted AND first_close IS NULL, NULL, split)"
    return splits.selectExpr(
        *("file", "split", "starts_quoted", "first_close"),
        f"max({record_start_split}) OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS begun_in",
        f"first(first_filled) IGNORE NULLS OVER ({file_window} ROWS UNBOUNDED PRECEDING) AS header_place",
        f"first(is_crlf) OVER ({file_window} ROWS UNBOUNDED PRECEDING) AS is_crlf",
    )
