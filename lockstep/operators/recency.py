"""Select the index dates to ingest."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.sql import aliased_exprs
from lockstep.options import require

MAX_LOOKBACK_DAYS = 14


def filter_date_range(lines: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to lines whose index_date is between `start` and `end`, inclusive."""
    require(start <= end, f"The start {start} lies after the end {end}")
    return lines.filter(
        f"index_date BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}'"
    )


def latest_index_days(
    lines: DataFrame,
    days: int,
    as_of: date | None = None,
    max_lookback: int = MAX_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the latest `days` dates with a non-empty index, within the `max_lookback` days ending on `as_of`.

    Weekends and holidays are skipped because they have no index. `as_of` defaults to the latest
    requested date, whether or not it had an index.
    """
    require(days >= 1 and max_lookback >= 1, "days and max_lookback must be at least 1")
    if as_of:
        lines = filter_date_range(
            lines, as_of - timedelta(days=max_lookback - 1), as_of
        )
    requested_dates = lines.groupBy("index_date").agg(
        *aliased_exprs(available="count_if(line != '') > 0")
    )
    newest_first = (
        "sort_array(collect_list(struct(index_date, available)), false) AS recent"
    )
    age_days = "datediff(recent[0].index_date, day.index_date)"
    available_dates = (
        f"filter(recent, day -> day.available AND {age_days} < {max_lookback:d})"
    )
    return (
        requested_dates.orderBy(F.desc("index_date"))
        .limit(max_lookback)
        .selectExpr(newest_first)
        .selectExpr(
            f"explode(slice({available_dates}, 1, {days:d}).index_date) AS index_date"
        )
    )


def filter_index_dates(lines: DataFrame, dates: list[date]) -> DataFrame:
    """Filter to the given index dates with a predicate that prunes the scan."""
    return lines.filter(F.col("index_date").isin(dates))
