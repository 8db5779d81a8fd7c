"""Extract share prices from free-text footnotes and remarks."""

from lockstep.functions.sql import literal
from lockstep.functions.text import IGNORE_CASE, matches

# Price formats used in filings: a number with thousands separators, a range, and a weighted average.
_NUMBER = r"([0-9]{1,3}(?:,[0-9]{3})*(?:\.[0-9]+)?)"
_DOLLARS = rf"\s*+\$?\s*+{_NUMBER}"
_RANGE = rf"{IGNORE_CASE}from{_DOLLARS}\s*+to{_DOLLARS}"
_WEIGHTED = (
    rf"{IGNORE_CASE}weighted average (?:purchase )?price\s*+of{_DOLLARS}".replace(
        " ", r"[ \xa0]"
    )
)


def _extract_number(text: str, pattern: str, group: int = 1) -> str:
    return f"double(replace(regexp_extract({text}, {literal(pattern)}, {group}), ','))"


def has_price(text: str) -> str:
    """Check whether `note_price` finds a price, which is true for any text containing a digit."""
    return matches(text, "[0-9]")


def note_price(text: str) -> str:
    """Extract a struct of price_rule, price_avg, price_min and price_max, all null if no price is found.

    In order of precedence, use the midpoint of a range ('from $1 to $2'), a stated weighted average,
    or the first number in the text.
    """

    def build_struct(
        rule: str, average: str, low: str = "NULL", high: str = "NULL"
    ) -> str:
        return f"struct({rule} AS price_rule, {average} AS price_avg, {low} AS price_min, {high} AS price_max)"

    low = _extract_number(text, _RANGE, 1)
    high = _extract_number(text, _RANGE, 2)
    return f"""CASE
        WHEN NOT {has_price(text)} THEN {build_struct("NULL", "NULL")}
        WHEN {matches(text, _RANGE)} THEN {build_struct("'range'", f"({low} + {high}) / 2", low, high)}
        WHEN {matches(text, _WEIGHTED)} THEN {build_struct("'weighted'", _extract_number(text, _WEIGHTED))}
        ELSE {build_struct("'first_number'", _extract_number(text, _NUMBER))}
    END"""
