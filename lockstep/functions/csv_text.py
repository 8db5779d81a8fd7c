"""Parse and format CSV text stored in a string column.

Spark's CSV reader requires one schema for all input. Submitted files each have their own header,
so they are parsed into arrays instead. Quoted fields may contain commas, line breaks and doubled quotes.
An unclosed quote extends to the end of the input, and backslashes are not escape characters.
"""

from lockstep.functions.sql import literal
from lockstep.functions.text import extract, matches, substitute

# Possessive quantifiers let the JVM match fields of any length without recursion.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIELDS = f"{_FIELD}(?:,{_FIELD})*+"
_RECORD = literal(rf"({_FIELDS})(?:\r?\n|\z)")
_FIELD_AFTER_COMMA = literal(f",({_FIELD})")
_QUOTED_FIELD = literal(f'(?s)^"({_QUOTED_TEXT})"?(.*)')
_NEEDS_QUOTES = r'[",\r\n\ufeff]'


def _unquote(field: str) -> str:
    quoted_text, suffix = (
        f"regexp_extract({field}, {_QUOTED_FIELD}, {group})" for group in (1, 2)
    )
    return f"""if(startswith({field}, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), {field})"""


def parse_csv_fields(record: str) -> str:
    """Parse one CSV record into an array of fields."""
    raw_fields = f"regexp_extract_all(concat(',', {record}), {_FIELD_AFTER_COMMA}, 1)"
    unquoted_fields = f"transform({raw_fields}, field -> {_unquote('field')})"
    return f"""if(contains({record}, '"'), {unquoted_fields}, split({record}, ','))"""


def ends_within_quotes(line: str, starts_within: bool) -> str:
    """Check whether a line ends inside a quoted field. `starts_within` says whether it also starts inside one."""
    text = f"""concat('"', {line})""" if starts_within else line
    has_open_quote = matches(text, rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z')
    return f"""if(contains({line}, '"'), {has_open_quote}, {starts_within})"""


def csv_header(content: str) -> str:
    """Parse only a file's first record into an array of fields; null if the file has no records."""
    return parse_csv_fields(
        extract(content, rf"\A\ufeff?+(?:\r?\n)*+(?!\z)({_FIELDS})")
    )


def csv_records(content: str) -> str:
    """Parse a whole file into an array of field arrays, dropping the byte-order mark and empty lines."""
    text = substitute(f"coalesce({content}, '')", r"\A\ufeff", "")
    records = f"array_remove(regexp_extract_all({text}, {_RECORD}, 1), '')"
    return f"transform({records}, record -> {parse_csv_fields('record')})"


def format_csv_line(fields: str) -> str:
    """Format an array of fields as a newline-terminated CSV line; nulls become empty fields."""
    quoted = """concat('"', replace(field, '"', '""'), '"')"""
    escaped_fields = f"transform({fields}, field -> if({matches('field', _NEEDS_QUOTES)}, {quoted}, field))"
    return rf"concat(array_join({escaped_fields}, ',', ''), '\n')"
