"""Daily pipelines: ingest both markets, or process one market from raw input to flagged trades."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lockstep.operators.flagging import (
    flag_fi,
    flag_fi_directional,
    flag_us,
    flag_us_directional,
)
from lockstep.options import FilingOptions, FlagOptions, RegisterOptions, require
from lockstep.plans.fi_ingest import ingest_fi, read_register_csv
from lockstep.plans.flagging import save_flagged
from lockstep.plans.us_ingest import ingest_us
from lockstep.schemas import US_TRADE_SCHEMA
from lockstep.sources.csv_folders import read_trades_csv, stage_trades_csv
from lockstep.sources.folders import FileSystem
from lockstep.sources.workspace import staged

log = logging.getLogger(__name__)


def ingest_markets(
    index_lines: DataFrame,
    responses: DataFrame,
    pages: DataFrame,
    us_output: str,
    fi_output: str,
    us_days: int = 3,
    as_of: date | None = None,
    filings: FilingOptions = FilingOptions(),
    register_options: RegisterOptions = RegisterOptions(days=3),
) -> DataFrame:
    """Run the US ingest and, if it succeeds, the Swedish ingest. Return one summary row per output directory."""
    spark = index_lines.sparkSession
    ingest_us(index_lines, responses, us_output, us_days, as_of, filings)
    ingest_fi(pages, fi_output, register_options)
    us_summary = _summarize_ingest(
        read_trades_csv(spark, us_output, US_TRADE_SCHEMA), "us", "filing_date"
    )
    return us_summary.unionByName(
        _summarize_ingest(read_register_csv(spark, fi_output), "fi", "pub_date")
    )


def filings_to_flags(
    index_lines: DataFrame,
    responses: DataFrame,
    run_dir: str,
    days: int = 1,
    as_of: date | None = None,
    filings: FilingOptions = FilingOptions(),
    flag_options: FlagOptions = FlagOptions(),
    direction: str | None = None,
) -> DataFrame:
    """Ingest US filings into ``<run_dir>/trades`` and write the flagged trades to ``<run_dir>/flagged``.

    Each run has its own directory. Rerunning with the same directory skips a completed ingest. If
    `direction` is set, each side gets its own flag columns.
    """
    spark = index_lines.sparkSession
    trades_path = f"{run_dir}/trades"
    settings = (days, as_of, filings)
    _ingest_once(
        spark,
        run_dir,
        settings,
        lambda: ingest_us(index_lines, responses, trades_path, *settings),
    )
    trades = stage_trades_csv(spark, trades_path, US_TRADE_SCHEMA)
    flagged = (
        flag_us_directional(trades, direction, flag_options)
        if direction
        else flag_us(trades, flag_options)
    )
    return save_flagged(flagged, f"{run_dir}/flagged")


def pages_to_flags(
    pages: DataFrame,
    run_dir: str,
    register_options: RegisterOptions = RegisterOptions(),
    flag_options: FlagOptions = FlagOptions(),
    direction: str | None = None,
) -> DataFrame:
    """Ingest and flag Swedish register pages, like `filings_to_flags`. Each crawl is flagged independently."""
    spark = pages.sparkSession
    trades_path = f"{run_dir}/trades"
    _ingest_once(
        spark,
        run_dir,
        register_options,
        lambda: ingest_fi(pages, trades_path, register_options),
    )
    trades = read_register_csv(spark, trades_path)
    if direction:
        flagged = flag_fi_directional(
            staged(trades), direction, flag_options, scope=["crawl_id"]
        )
    else:
        flagged = flag_fi(
            trades, flag_options, scope=["crawl_id"], order_by=["page", "row_no"]
        )
    return save_flagged(flagged, f"{run_dir}/flagged")


def _ingest_once(
    spark: SparkSession, run_dir: str, settings: object, ingest: Callable[[], object]
) -> None:
    fs = FileSystem(spark, run_dir)
    marker = f"{run_dir}/_INGESTED"
    if fs.exists(marker):
        require(
            fs.read_text(marker) == repr(settings),
            f"{run_dir} was ingested with other settings",
        )
        log.info("%s is already ingested", run_dir)
    else:
        ingest()
        fs.create_text(marker, repr(settings))


def _summarize_ingest(trades: DataFrame, market: str, date_column: str) -> DataFrame:
    return trades.selectExpr(
        f"'{market}' AS market",
        "count(*) AS rows_written",
        "count(DISTINCT issuer) AS issuers",
        f"min({date_column}) AS first_day",
        f"max({date_column}) AS last_day",
    )
