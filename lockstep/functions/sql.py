"""Helpers for SQL quoting and for converting SQL expressions to Columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | float) -> str:
    """Format a SQL string or double literal. Numbers are never decimals, which would compare differently."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    return f"{float(value)!r}D"


def literals(values: Iterable[str]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_literal(entries: Mapping[str, str]) -> str:
    """Build a string-to-string map literal."""
    return f"map({literals(text for entry in entries.items() for text in entry)})"


def identifier(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_present(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``agg`` and ``groupBy``."""
    return [F.expr(expression) for expression in expressions]


def aliased_exprs(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased Columns for ``agg``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def named_exprs(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-Column mapping for ``withColumns``."""
    return {name: F.expr(expression) for name, expression in expressions.items()}
