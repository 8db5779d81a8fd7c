"""Flagging jobs for a single trade CSV, both markets, or a table of files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators.flagging import (
    flag_fi,
    flag_fi_directional,
    flag_us,
    flag_us_directional,
)
from lockstep.operators.trade_files import (
    validate_files,
    flag_fi_records,
    flag_us_records,
    rewrite_files,
    unusable_files,
)
from lockstep.options import FlagOptions, require
from lockstep.schemas import TABLE_SCHEMAS
from lockstep.sources.csv_folders import (
    read_trades_csv,
    stage_trades_csv,
    write_trades_csv,
)
from lockstep.sources.folders import FileSystem, recover_pending_publish
from lockstep.sources.tables import write_quarantine, write_table
from lockstep.sources.workspace import checkpointed

log = logging.getLogger(__name__)

_BUY_FLAGGERS = {"us": flag_us, "fi": flag_fi}
_DIRECTIONAL_FLAGGERS = {"us": flag_us_directional, "fi": flag_fi_directional}


@dataclass(frozen=True)
class FlagSummary:
    """Counts of the rows written and flagged by a flagging job."""

    rows_written: int
    coordinated_rows: int


@dataclass(frozen=True)
class FlagPaths:
    """Input and output paths of a flagging job. The input is overwritten only if `in_place` is set."""

    source: str
    output: str | None = None
    in_place: bool = False

    def __post_init__(self) -> None:
        require(
            self.in_place != bool(self.output),
            f"{self.source} needs exactly one of an output and in place",
        )

    def target(self, spark: SparkSession) -> str:
        """Return the output path. Unless `in_place` is set, it must not equal, contain or be nested under the input."""
        if self.in_place:
            return self.source
        outer, inner = sorted(
            FileSystem(spark, path).absolute(path) + "/"
            for path in (self.source, self.output)
        )
        require(
            not inner.startswith(outer),
            f"The output {self.output} overlaps the input {self.source}",
        )
        return self.output


def write_flagged(flagged: DataFrame, path: str) -> FlagSummary:
    """Write flagging results to a CSV directory. A row flagged on either side counts as coordinated."""
    has_sell_flag = ("coordinated_sell", "boolean") in flagged.dtypes
    is_flagged = "coordinated OR coordinated_sell" if has_sell_flag else "coordinated"
    summary = FlagSummary(
        **write_trades_csv(flagged, path, f"count_if({is_flagged}) AS coordinated_rows")
    )
    log.info(
        "%d of %d rows are coordinated: %s",
        summary.coordinated_rows,
        summary.rows_written,
        path,
    )
    return summary


def save_flagged(flagged: DataFrame, path: str) -> DataFrame:
    """Write flagging results to a CSV directory and read them back to avoid recomputing the flags."""
    write_flagged(flagged, path)
    return read_trades_csv(flagged.sparkSession, path, flagged.schema)


def flag_csv(
    spark: SparkSession,
    market: str,
    paths: FlagPaths,
    options: FlagOptions = FlagOptions(),
    direction: str | None = None,
) -> FlagSummary:
    """Flag coordinated buys in a market's trade CSV or, if `direction` is set, each side in its own columns."""
    target = paths.target(spark)
    # The Swedish buy flagger scans its input only once, then works from its materialized, deduplicated buys.
    trades = stage_trades_csv(
        spark, paths.source, read_once=market == "fi" and not direction
    )
    if direction:
        return write_flagged(
            _DIRECTIONAL_FLAGGERS[market](trades, direction, options), target
        )
    return write_flagged(_BUY_FLAGGERS[market](trades, options), target)


def flag_markets(
    spark: SparkSession,
    paths_by_market: dict[str, FlagPaths],
    options: FlagOptions = FlagOptions(),
    direction: str | None = None,
) -> dict[str, FlagSummary]:
    """Flag the markets sequentially. A failure leaves the remaining markets untouched.

    Flagging is idempotent, so an interrupted run can be completed by rerunning it.
    """
    return {
        market: flag_csv(spark, market, paths, options, direction)
        for market, paths in paths_by_market.items()
    }


def flag_files(
    spark: SparkSession,
    market: str,
    paths: FlagPaths,
    options: FlagOptions = FlagOptions(),
) -> DataFrame:
    """Flag each of a market's files in a Parquet table of files, and return the flagged records.

    Empty and rejected files are written unchanged and recorded with a reason in the quarantine table
    ``<target>_unusable``. An in-place run also preserves the files of other markets.
    """
    target = paths.target(spark)
    recover_pending_publish(spark, paths.source)
    files = spark.read.schema(TABLE_SCHEMAS["trade_files"]).parquet(paths.source)
    validated = checkpointed(
        validate_files(files.filter(files.market == market), options.by)
    )
    flag_records, replaced_columns = {
        "us": (flag_us_records, ()),
        "fi": (flag_fi_records, ("price", "volume")),
    }[market]
    flagged = checkpointed(flag_records(validated, options))
    rewritten = rewrite_files(validated, flagged, replaced_columns)
    if paths.in_place:
        rewritten = rewritten.unionByName(
            files.filter(~files.market.eqNullSafe(market))
        )
    write_quarantine(unusable_files(validated), f"{target.rstrip('/')}_unusable")
    write_table(rewritten, target)
    return flagged.drop("fields")
