"""Batch processing of submitted CSV files, stored one per table row, each with its own schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.alignment import align_cells, column_positions
from lockstep.functions.csv_text import csv_header, format_csv_line, csv_records
from lockstep.functions.headers import canonical_header
from lockstep.functions.numbers import format_plain_number
from lockstep.functions.sql import exprs, literals, named_exprs
from lockstep.operators.flagging import flag_fi, flag_us
from lockstep.operators.frames import with_column_once
from lockstep.options import FlagOptions
from lockstep.schemas import FI_TRADE_COLUMNS, FLAG_COLUMNS, US_TRADE_COLUMNS

_FILE_KEY = ("file_id", "market", "file_name")
_US_REQUIRED_COLUMNS = ("buyer", "filing_date", "issuer", "price", "trade_date")
_FI_REQUIRED_COLUMNS = {
    "publication": ("issuer", "nature", "pub_date"),
    "transaction": ("issuer", "nature", "tx_date"),
}
_CANONICAL_NAMES = f"transform(header, cell -> {canonical_header('cell')})"
_IS_UNUSABLE = "verdict IN ('empty', 'rejected')"


def validate_files(files: DataFrame, by: str = "publication") -> DataFrame:
    """Parse each US or Swedish file into a header and records, and validate it for flagging.

    ``names`` holds the header, normalized for Swedish files. ``verdict`` is 'empty', 'header_only',
    'rejected' (a required column is missing, or a record has too many fields) or 'ok'. Only empty and
    rejected files retain their raw content.
    """
    parsed = with_column_once(
        files.filter("market IN ('us', 'fi')"), "records", csv_records("content")
    )
    parsed = parsed.withColumns(
        named_exprs(
            header="coalesce(get(records, 0), array())",
            records="slice(records, 2, size(records))",
        )
    )
    parsed = with_column_once(
        parsed, "names", f"if(market = 'fi', {_CANONICAL_NAMES}, header)"
    )
    required = f"if(market = 'fi', array({literals(_FI_REQUIRED_COLUMNS[by])}), array({literals(_US_REQUIRED_COLUMNS)}))"
    profiled = parsed.withColumns(
        named_exprs(
            column_count="size(header)",
            record_count="bigint(size(records))",
            short_records="bigint(size(filter(records, fields -> size(fields) < size(header))))",
            long_records="bigint(size(filter(records, fields -> size(fields) > size(header))))",
            missing_columns=f"array_except({required}, names)",
        )
    )
    verdict = """CASE
        WHEN column_count = 0 THEN 'empty'
        WHEN record_count = 0 THEN 'header_only'
        WHEN size(missing_columns) > 0 OR long_records > 0 THEN 'rejected'
        ELSE 'ok'
    END"""
    return profiled.withColumns(named_exprs(verdict=verdict)).withColumns(
        named_exprs(content=f"if({_IS_UNUSABLE}, content, NULL)")
    )


def unusable_files(checked: DataFrame) -> DataFrame:
    """Return the empty and rejected files with their content and a human-readable reason."""
    reason = """if(verdict = 'empty', 'no header', concat_ws('; ',
        if(size(missing_columns) > 0, concat('missing columns: ', array_join(missing_columns, ', ')), NULL),
        if(long_records > 0, concat('records longer than the header: ', long_records), NULL)))"""
    return checked.filter(_IS_UNUSABLE).selectExpr(
        *_FILE_KEY, "verdict", f"{reason} AS reason", "content"
    )


def header_map(files: DataFrame) -> DataFrame:
    """Return one row per register file column, with its canonical name and whether an earlier column shadows it."""
    headers = with_column_once(
        with_column_once(files, "header", csv_header("content")),
        "names",
        _CANONICAL_NAMES,
    )
    cells = headers.selectExpr(
        "file_id", "header", "names", "posexplode(names) AS (position, canonical)"
    )
    return cells.selectExpr(
        "file_id",
        "position + 1 AS column_no",
        "header[position] AS header",
        "canonical",
        "array_position(names, canonical) <= position AS shadowed",
    )


def extract_file_records(
    checked: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Explode the 'ok' files into one row per record, with `columns` aligned by name as strings.

    `extra_exprs` may reference the file's columns, ``positions`` and the record's ``fields``.
    """
    files = with_column_once(
        checked.filter("verdict = 'ok'"),
        "positions",
        column_positions("names", columns),
    )
    column_exprs = (
        f"{cell} AS {name}"
        for name, cell in align_cells("fields", "positions", columns).items()
    )
    records = files.selectExpr("*", "posexplode(records) AS (place, fields)")
    return records.selectExpr(
        "file_id", "place + 1 AS record_no", *column_exprs, *extra_exprs
    )


def combine_files(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combine all records under a fixed schema, collecting any extra columns in other_columns."""
    cell_struct = "struct(name AS name, nullif(get(fields, position), '') AS value)"
    extra_columns = f"transform(names, (name, position) -> if(array_contains(positions, position), NULL, {cell_struct}))"
    return extract_file_records(
        checked,
        columns,
        f"filter({extra_columns}, other -> other IS NOT NULL) AS other_columns",
    )


def flag_us_records(
    checked: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Flag each US file independently. Without a transaction_code column, all of its records count as purchases."""
    records = extract_file_records(
        checked,
        US_TRADE_COLUMNS,
        "fields",
        "array_contains(names, 'transaction_code') AS coded",
    )
    records = records.withColumns(
        named_exprs(transaction_code="if(coded, transaction_code, 'P')")
    )
    flagged = flag_us(records, options, scope=["file_id"])
    return flagged.withColumns(
        named_exprs(transaction_code="if(coded, transaction_code, NULL)")
    ).drop("coded")


def flag_fi_records(
    checked: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Flag each Swedish file independently. A missing currency or isin column is ignored when grouping."""
    security_keys = {
        f"_{name}": f"if(array_contains(names, '{name}'), {name}, '')"
        for name in ("currency", "isin")
    }
    records = (
        extract_file_records(checked, FI_TRADE_COLUMNS, "fields", "names")
        .withColumns(named_exprs(**security_keys))
        .drop("names")
    )
    flagged = flag_fi(
        records,
        options,
        scope=["file_id"],
        order_by=["record_no"],
        security=list(security_keys),
    )
    return flagged.drop(*security_keys)


def rewrite_files(
    checked: DataFrame, flagged: DataFrame, replaced_columns: Sequence[str] = ()
) -> DataFrame:
    """Serialize the flagged records back into each file's content. Unusable files pass through unchanged.

    Record and column order are preserved, as is the original text outside `replaced_columns`. Each flag
    column overwrites a stale one or is appended. All of a file's lines are collected in one task, which
    is acceptable because they were parsed from a single value to begin with.
    """
    updated_columns = [*FLAG_COLUMNS, *replaced_columns]
    updated_names = f"array({literals(updated_columns)})"
    # The layout lists a file's output columns as indexes into the updated values followed by the original fields.
    source_indexes = f"""transform(names, (name, position) -> CASE
        WHEN array_contains({updated_names}, name) AND array_position(names, name) = position + 1
            THEN int(array_position({updated_names}, name)) - 1
        WHEN name NOT IN ({literals(FLAG_COLUMNS)}) THEN {len(updated_columns)} + position
    END)"""
    layout = f"array_union(array_compact({source_indexes}), sequence(0, {len(FLAG_COLUMNS) - 1}))"

    dtypes = dict(flagged.dtypes)
    values = ", ".join(
        format_plain_number(name) if dtypes[name] == "double" else f"string({name})"
        for name in updated_columns
    )
    sorted_lines = f"sort_array(collect_list(struct(record_no, concat(array({values}), fields) AS cells))).cells AS lines"
    records = flagged.groupBy("file_id").agg(*exprs(sorted_lines))

    lines = f"concat(array(concat({updated_names}, names)), coalesce(lines, array()))"
    content = f"array_join(transform({lines}, cells -> {format_csv_line('transform(layout, slot -> get(cells, slot))')}), '')"
    usable = checked.filter(f"NOT {_IS_UNUSABLE}").selectExpr(
        *_FILE_KEY, "names", f"{layout} AS layout"
    )
    rewritten = usable.join(records, "file_id", "left").selectExpr(
        *_FILE_KEY, f"{content} AS content"
    )
    return rewritten.unionByName(
        checked.filter(_IS_UNUSABLE).selectExpr(*_FILE_KEY, "content")
    )
