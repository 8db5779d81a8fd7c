"""Unicode-aware text cleaning. Spark's built-in ``trim`` only removes ASCII spaces."""

from lockstep.functions.sql import literal

IGNORE_CASE = "(?iU)"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match, or null if there is no match."""
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group}), 0)"


def matches(text: str, pattern: str) -> str:
    """Check whether the text contains a regex match, returning false for null."""
    return f"coalesce({text} RLIKE {literal(pattern)}, false)"


def substitute(text: str, pattern: str, replacement: str) -> str:
    """Replace all regex matches in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace, including non-breaking spaces."""
    return rf"regexp_extract({text}, r'(?Us)\S(?:.*\S)?', 0)"


def normalize_text(text: str) -> str:
    """Trim and uppercase text for comparing names and codes."""
    return f"upper({strip(text)})"


def collapse_whitespace(text: str) -> str:
    """Trim text and collapse consecutive whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'(?U)\s(?:\s++|(?<! ))', ' '))"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only whitespace."""
    return "(NOT " + matches(text, r"(?U)\S") + ")"


def is_valid_pattern(pattern: str) -> str:
    """Check whether ``RLIKE`` can compile the pattern. An invalid regex would fail the whole job."""
    compiled = f"try_reflect('java.util.regex.Pattern', 'compile', concat('{IGNORE_CASE}', {pattern}))"
    return f"({compiled} IS NOT NULL)"
