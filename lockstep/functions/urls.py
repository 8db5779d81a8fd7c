"""Build, parse and resolve filing archive URLs."""

from lockstep.functions.sql import literal
from lockstep.functions.text import extract, matches, substitute

ACCESSION_NUMBER = "[0-9]{10}-[0-9]{2}-[0-9]{6}"
FILING_FOLDER = f"edgar/data/[0-9]+/{ACCESSION_NUMBER}"
INDEX_PAGE_SUFFIX = "-index.htm"

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
# Capture groups: (1) scheme and host, (2) path, (3) query and fragment.
_URL_PARTS = literal(rf"(?s)^((?:{_SCHEME})?(?://[^/?#]*)?)([^?#]*)(.*)")


def daily_index_url(date: str, archive_url: str) -> str:
    """Build the URL of the daily filing index for a date."""
    return (
        f"concat({literal(archive_url)}, 'edgar/daily-index/', year({date}), '/QTR', quarter({date}),"
        f" '/form.', replace(string({date}), '-'), '.idx')"
    )


def accession_url(txt_path: str, archive_url: str) -> str:
    """Build a filing's folder URL from its .txt path in the index."""
    return f"concat({literal(archive_url)}, substring_index({txt_path}, '.txt', 1))"


def accession_number(folder_url: str) -> str:
    """Extract the accession number, which is the same in every folder that a filing is listed under."""
    return f"substring_index({folder_url}, '/', -1)"


def index_page_url(folder_url: str) -> str:
    """Build the URL of the index page that lists the files in a filing's folder."""
    return f"concat({folder_url}, '/', {accession_number(folder_url)}, '{INDEX_PAGE_SUFFIX}')"


def filing_folder(url: str) -> str:
    """Extract the filing folder that contains a URL at any depth, or null if there is none."""
    return extract(url, f"(?s)^(.*?{FILING_FOLDER})/")


def filing_year(url: str) -> str:
    """Extract the two-digit year from a URL's accession number, defaulting to 'other'."""
    return "coalesce(" + extract(url, "[0-9]{10}-([0-9]{2})-[0-9]{6}") + ", 'other')"


def join_url(base_url: str, href: str) -> str:
    """Resolve a link to an absolute URL against `base_url`, leaving dot segments unchanged."""
    origin, path = (
        f"regexp_extract({base_url}, {_URL_PARTS}, {group})" for group in (1, 2)
    )
    folder = f"coalesce({extract(path, '(?s).*/', 0)}, '/')"
    return f"""concat(CASE
        WHEN {matches(href, "^" + _SCHEME)} THEN ''
        WHEN startswith({href}, '//') THEN concat(substring_index({base_url}, ':', 1), ':')
        WHEN startswith({href}, '/') THEN {origin}
        WHEN startswith({href}, '?') THEN concat({origin}, {path})
        WHEN startswith({href}, '#') THEN substring_index({base_url}, '#', 1)
        ELSE concat({origin}, {folder})
    END, {href})"""


def remove_dot_segments(url: str) -> str:
    """Resolve './' and '../' segments in the path of an absolute URL, per RFC 3986."""
    origin, path, suffix = (
        f"regexp_extract({url}, {_URL_PARTS}, {group})" for group in (1, 2, 3)
    )
    segments = "split(" + substitute(path, r"/\.\.?\z", "$0/") + ", '/')"
    resolved = f"""aggregate({segments}, cast(array() AS array<string>), (kept, segment) -> CASE segment
        WHEN '.' THEN kept
        WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
        ELSE array_append(kept, segment)
    END)"""
    return f"if(contains({url}, '/.'), concat({origin}, array_join({resolved}, '/'), {suffix}), {url})"
