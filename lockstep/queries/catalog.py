"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lockstep.queries import (
    fi_register,
    files,
    flags,
    merges,
    models,
    networks,
    quality,
    signals,
    streams,
    us_filings,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        flags,
        us_filings,
        fi_register,
        files,
        signals,
        quality,
        networks,
        merges,
        streams,
        models,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
