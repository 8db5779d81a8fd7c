"""Date parsing and formatting expressions, all independent of the session time zone."""

from lockstep.functions.text import extract, substitute

_YEAR = "(?!0000)[0-9]{4}"
_DAY_OR_MONTH = "[0-9]{1,2}"
_ISO_START = rf"(?U)^\s*+({_YEAR}-[0-9]{{2}}-[0-9]{{2}})"
_REGISTER_DATE = rf"(?U)^\s*+({_YEAR}-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}|{_DAY_OR_MONTH}([/-]){_DAY_OR_MONTH}\2{_YEAR})(?:[\sT]|\z)"
_DAY_FIRST = rf"^({_DAY_OR_MONTH})[/-]({_DAY_OR_MONTH})[/-]({_YEAR})"

# ISO date prefix length for each period granularity.
PERIODS = {"year": 4, "month": 7, "day": 10}


def iso_day(text: str) -> str:
    """Parse a leading yyyy-mm-dd date, ignoring trailing text. Return null if there is none."""
    return f"try_cast({extract(f'string({text})', _ISO_START)} AS date)"


def register_day(text: str) -> str:
    """Parse a day/month/year, year-month-day or day-month-year date, optionally followed by a time.

    The format is detected per value, so mixed formats never swap day and month.
    """
    date_text = extract(f"string({text})", _REGISTER_DATE)
    return f"try_cast({substitute(date_text, _DAY_FIRST, '$3-$2-$1')} AS date)"


def compact_day(text: str) -> str:
    """Parse a yyyymmdd date, returning null if it is invalid."""
    return iso_day(
        f"concat_ws('-', left({text}, 4), substring({text}, 5, 2), right({text}, 2))"
    )


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def month_start(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date}, 'MM')"


def period_label(date: str, period: str = "month", undated: str = "undated") -> str:
    """Format a date as an ISO year, month or day label, using `undated` for null dates."""
    return f"coalesce(left(string({date}), {PERIODS[period]}), '{undated}')"
