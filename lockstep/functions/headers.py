"""Map the register's English and Swedish headers to canonical column names."""

from collections.abc import Mapping

from lockstep.functions.sql import map_literal
from lockstep.functions.text import collapse_whitespace

# Header aliases for each canonical column. Unmapped headers keep their normalized text.
HEADER_SPELLINGS = {
    "pub_date": ("publication date", "publiceringsdatum"),
    "tx_date": ("transaction date", "transaktionsdatum"),
    "issuer": ("emittent",),
    "buyer": (
        "person discharging managerial responsibilities",
        "person i ledande ställning",
        "pdmr",
    ),
    "associated": ("closely associated", "närstående"),
    "nature": ("nature of transaction", "karaktär", "transaktionstyp"),
    "instrument": ("instrument name", "instrumentnamn"),
    "instrument_type": ("instrument type", "instrumenttyp"),
    "volume": ("volym",),
    "unit": ("volymsenhet",),
    "price": ("pris",),
    "currency": ("valuta",),
}
CSV_ALIASES = {
    header: name for name, headers in HEADER_SPELLINGS.items() for header in headers
}
# The register's result pages misspell one header.
PAGE_ALIASES = {**CSV_ALIASES, "intrument type": "instrument_type"}

_LONG_DASHES = "\N{EN DASH}\N{EM DASH}"


def canonical_header(header: str, aliases: Mapping[str, str] = CSV_ALIASES) -> str:
    """Build a SQL expression that maps a column of header strings to canonical names."""
    normalized = (
        f"translate(lower({collapse_whitespace(header)}), '{_LONG_DASHES}', '--')"
    )
    return f"coalesce({map_literal(aliases)}[{normalized}], {normalized})"


def canonical_column_name(name: str) -> str:
    """Apply the `normalize_header` rules to a DataFrame column name, returning a name rather than SQL."""
    normalized = (
        " ".join(name.split()).lower().translate(str.maketrans(_LONG_DASHES, "--"))
    )
    return CSV_ALIASES.get(normalized, normalized)
