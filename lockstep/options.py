"""Options for the ingest and flagging jobs, validated on construction."""

import math
from dataclasses import dataclass

ARCHIVE_URL = "https://filings.example/Archives/"
BUY_AND_SELL_CODES = "P,C,A,S,D,F"
BASES = ("publication", "transaction")
DIRECTIONS = {"buy": ("buy",), "sell": ("sell",), "both": ("buy", "sell")}


def require(condition: bool, message: str) -> None:
    """Raise a ValueError with `message` if `condition` is false."""
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class FlagOptions:
    """Criteria for flagging a group of trades as coordinated.

    Attributes:
        by: Group by "publication" (filing) date or "transaction" date.
        abs_tol: Absolute tolerance. A price span up to this value is always accepted.
        pct_tol: Relative tolerance for the price span, as a fraction of the median price.
        min_parties: Minimum number of distinct parties, and of priced trades, in a flagged group.
        keep_history: Swedish register only: also evaluate superseded publications.
        prefer_revised: Swedish register only: prefer the Revised row when deduplicating.
    """

    by: str = "publication"
    abs_tol: float = 0.02
    pct_tol: float = 0.003
    min_parties: int = 2
    keep_history: bool = False
    prefer_revised: bool = True

    def __post_init__(self) -> None:
        require(self.by in BASES, f"by must be one of {BASES}, not {self.by!r}")
        require(0 <= self.abs_tol < math.inf, "abs_tol must be finite and not negative")
        require(0 <= self.pct_tol < math.inf, "pct_tol must be finite and not negative")
        require(self.min_parties >= 1, "min_parties must be at least 1")


@dataclass(frozen=True)
class FilingOptions:
    """Options for parsing and filtering Form 4 transactions in the US ingest.

    Attributes:
        codes: Comma-separated transaction codes.
        ten_percent_only: Keep only trades by ten-percent owners.
        keep_otc: Also keep tickers that do not look exchange-listed.
        archive_url: Base URL of the landed responses, with a trailing slash.
        min_cik_digits: Index lines with a shorter CIK (filer ID) are skipped.
        true_values: Lowercase XML values that mark a ten-percent owner.
        note_model: Path to a saved note price model. If set, missing prices are filled with its prediction
            instead of the first number in the note, and stay null if it has no confident candidate.
    """

    codes: str = "P,C"
    ten_percent_only: bool = True
    keep_otc: bool = False
    archive_url: str = ARCHIVE_URL
    min_cik_digits: int = 7
    true_values: tuple[str, ...] = ("true",)
    note_model: str | None = None

    def __post_init__(self) -> None:
        require(self.archive_url.endswith("/"), "archive_url must end in a slash")
        require(1 <= self.min_cik_digits <= 10, "min_cik_digits must be from 1 to 10")

    @property
    def code_list(self) -> list[str]:
        """The transaction codes, trimmed and uppercased."""
        return [code for code in map(str.strip, self.codes.upper().split(",")) if code]


@dataclass(frozen=True)
class RegisterOptions:
    """Options for selecting rows from each crawl in the Swedish ingest.

    Attributes:
        days: Number of most recent publication dates to keep.
        issuer: Case-insensitive regular expression to search for in the issuer name.
        start_page: First page to read.
        max_pages: Maximum number of pages to read.
        thousands: Thousands separator to strip from purely numeric cells; empty to disable.
    """

    days: int = 1
    issuer: str | None = None
    start_page: int = 1
    max_pages: int = 40
    thousands: str = ","

    def __post_init__(self) -> None:
        require(self.days >= 1, "days must be at least 1")
        require(self.start_page >= 1, "start_page must be at least 1")
        require(self.max_pages >= 1, "max_pages must be at least 1")
