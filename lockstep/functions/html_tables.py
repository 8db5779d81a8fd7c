"""Parse non-nested HTML tables from a string column.

Each page is cleaned as a whole rather than cell by cell: table, row and cell tags are replaced with ASCII
separator characters, and all other markup is stripped. Entities are decoded between `mark_tables` and
`extract_table_rows`, when they can no longer be mistaken for markup.
"""

import re

from lockstep.functions.sql import literal
from lockstep.functions.text import IGNORE_CASE, collapse_whitespace, substitute

_TABLE, _ROW, _CELL = "\x1d", "\x1e", "\x1f"
_SEPARATOR = f"[{_TABLE}{_ROW}{_CELL}]"
_TAG_END = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_OTHER_MARKUP = "|".join(
    [
        r"!--.*?-->",
        r"(script|style)\b.*?</\1\s*>",
        r"/t[rdh]\s*+>[^<]*+",
        rf"(?!/?table\b|t[rdh]\b)[a-z/!?]{_TAG_END}",
    ]
)


def mark_tables(html: str) -> str:
    """Strip a page's markup, leaving a separator at the start of each table, row and cell."""
    # Fast path: most cell boundaries have this exact form, and a literal replace is much cheaper than a regex.
    text = f"replace({substitute(html, _SEPARATOR, '')}, '</td><td>', '{_CELL}')"
    text = substitute(text, f"(?is)<(?:{_OTHER_MARKUP})", "")
    for tag, separator in (("t[dh]", _CELL), ("tr", _ROW), ("/?table", _TABLE)):
        text = substitute(text, rf"(?i)<{tag}\b{_TAG_END}", separator)
    return text


def extract_table_rows(marked_text: str, header_prefix: str) -> str:
    """Extract the first table with a header starting with `header_prefix`, as an array of arrays of trimmed cells.

    The header row comes first. Return an empty array if no table matches.
    """
    text = substitute(
        collapse_whitespace(f"coalesce({marked_text}, '')"),
        f" (?:(?={_SEPARATOR})|(?<={_SEPARATOR} ))",
        "",
    )
    row_char = f"[^{_TABLE}{_ROW}]"
    header = f"{row_char}*?{_CELL}{re.escape(header_prefix)}"
    pattern = f"{IGNORE_CASE}{_TABLE}{row_char}*+{_ROW}({header}[^{_TABLE}]*+)"
    table = f"regexp_extract({text}, {literal(pattern)}, 1)"
    rows = f"regexp_extract_all({table}, '{_CELL}([^{_ROW}]*+)', 1)"
    return f"transform({rows}, cells -> split(cells, '{_CELL}'))"
