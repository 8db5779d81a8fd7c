"""Ingest insider-trade disclosures and flag coordinated trading."""

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lockstep.functions.dates import PERIODS
from lockstep.operators.recency import MAX_LOOKBACK_DAYS
from lockstep.operators.register_pages import extract_register_rows
from lockstep.options import (
    BASES,
    DIRECTIONS,
    FilingOptions,
    FlagOptions,
    RegisterOptions,
    require,
)
from lockstep.plans.daily import filings_to_flags, ingest_markets, pages_to_flags
from lockstep.plans.fi_ingest import ingest_fi
from lockstep.plans.flagging import FlagPaths, flag_files, flag_markets
from lockstep.plans.merges import (
    merge_and_flag_us,
    merge_register_rows,
    merge_us_deliveries,
)
from lockstep.plans.scoring import SCORERS, score_tables
from lockstep.plans.us_ingest import (
    backfill_us,
    ingest_us,
    read_filing_index,
    repair_us,
)
from lockstep.queries.catalog import QUERIES
from lockstep.session import session_builder
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table, stream_table, write_table
from lockstep.streaming import flags, ingest

log = logging.getLogger("lockstep")

Options = TypeVar("Options")

_STREAM_JOBS = (
    "us-ingest",
    "documents",
    "fi-ingest",
    "fetch-health",
    "us-flags",
    "us-closed-days",
    "fi-flags",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 2 for invalid options or input; other exceptions propagate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(session_builder().getOrCreate(), args)
    except ValueError as error:
        log.error("%s", error)
        return 2
    return 0


def _ingest_us(spark: SparkSession, args: Namespace) -> None:
    """Write the US trades of the latest index days to a CSV folder."""
    options = _build_options(FilingOptions, args)
    ingest_us(
        *_read_filing_inputs(spark, args),
        args.output,
        args.days,
        args.as_of,
        options,
        args.max_lookback,
    )


def _backfill_us(spark: SparkSession, args: Namespace) -> None:
    """Backfill US trades for an index date or date range into a persistent table, or repair them after a refetch."""
    job = repair_us if args.report else backfill_us
    job_kwargs = {
        "options": _build_options(FilingOptions, args),
        "redo": args.redo,
        "trust_fetch_times": args.trust_fetch_times,
    }
    trades_df = job(
        *_read_filing_inputs(spark, args),
        args.output,
        args.start,
        args.end,
        **job_kwargs,
    )
    if args.report:
        write_table(trades_df.filter("outcome != 'kept'"), args.report)


def _ingest_fi(spark: SparkSession, args: Namespace) -> None:
    """Write the register rows of the latest publication days to a CSV folder."""
    ingest_fi(
        _read_register_pages(spark, args),
        args.output,
        _build_options(RegisterOptions, args),
        args.stops,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Run the US ingest and then the Swedish one."""
    inputs = (*_read_filing_inputs(spark, args), _read_register_pages(spark, args))
    options = (
        _build_options(FilingOptions, args),
        _build_options(RegisterOptions, args),
    )
    ingest_markets(
        *inputs, args.us_output, args.fi_output, args.us_days, args.as_of, *options
    ).show()


def _flag(spark: SparkSession, args: Namespace) -> None:
    """Flag trades in a US CSV, a Swedish CSV, or both in that order."""
    paths = {
        "us": (args.us_input, args.us_output),
        "fi": (args.fi_input, args.fi_output),
    }
    paths_by_market = {
        market: FlagPaths(source, output, args.in_place)
        for market, (source, output) in paths.items()
        if source
    }
    require(bool(paths_by_market), "Give --us-input, --fi-input or both")
    flag_markets(
        spark, paths_by_market, _build_options(FlagOptions, args), args.direction
    )


def _flag_files(spark: SparkSession, args: Namespace) -> None:
    """Flag each CSV file in a table of files independently."""
    flag_files(
        spark,
        args.market,
        FlagPaths(args.input, args.output, args.in_place),
        _build_options(FlagOptions, args),
    )


def _daily_us(spark: SparkSession, args: Namespace) -> None:
    """Ingest and flag US filings in one run, which can be restarted with the same output folder."""
    options = (_build_options(FilingOptions, args), _build_options(FlagOptions, args))
    filings_to_flags(
        *_read_filing_inputs(spark, args),
        args.output,
        args.days,
        args.as_of,
        *options,
        args.direction,
    )


def _daily_fi(spark: SparkSession, args: Namespace) -> None:
    """Ingest and flag register pages in one run, which can be restarted with the same output folder."""
    options = (_build_options(RegisterOptions, args), _build_options(FlagOptions, args))
    pages_to_flags(
        _read_register_pages(spark, args), args.output, *options, args.direction
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed rows into a persistent table as a single batch."""
    store = TableStore(spark, args.output)
    if args.table == "fi-register":
        merge_register_rows(
            store, extract_register_rows(_read_register_pages(spark, args)), args.period
        )
    elif args.table == "us-trades":
        merge_us_deliveries(
            store, read_table(spark, args.data, "us_trades"), args.period
        )
    else:
        merge_and_flag_us(
            store,
            read_table(spark, args.data, "us_trades"),
            _build_options(FlagOptions, args),
            args.period,
        )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update tables from a stream of incoming files, either continuously or until caught up."""
    read_stream = partial(stream_table, spark, args.data, max_files=args.max_files)
    filing_options = _build_options(FilingOptions, args)
    flag_options = _build_options(FlagOptions, args)
    sink_kwargs = {"path": args.output, "every": args.every}
    partitioned_kwargs = {"period": args.period, **sink_kwargs}
    match args.job:
        case "us-ingest":
            responses_df = read_table(spark, args.data, "responses")
            query = ingest.stream_us_trades(
                read_stream("index_lines"),
                responses_df,
                options=filing_options,
                **partitioned_kwargs,
            )
        case "documents":
            query = ingest.stream_documents(
                read_stream("index_lines"),
                read_stream("responses"),
                options=filing_options,
                **sink_kwargs,
            )
        case "fi-ingest":
            query = ingest.stream_register_notices(
                read_stream("register_pages"), **partitioned_kwargs
            )
        case "fetch-health":
            query = ingest.stream_hourly_health(read_stream("responses"), **sink_kwargs)
        case "us-flags":
            query = flags.stream_us_alerts(
                read_stream("us_trades"), options=flag_options, **partitioned_kwargs
            )
        case "us-closed-days":
            flags.run_final_us_alerts(
                read_stream("us_trades"), options=flag_options, **sink_kwargs
            )
            return
        case "fi-flags":
            query = flags.stream_fi_buys(
                read_stream("fi_trades"), options=flag_options, **partitioned_kwargs
            )
    query.awaitTermination()


def _score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to the landed tables, and write its predictions as a Parquet table."""
    write_table(score_tables(spark, args.kind, args.model, args.data), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show its first rows or save the full result."""
    query = QUERIES[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    require(
        accepts_output or not args.output,
        f"{args.name} writes no tables of its own; use --save for its result",
    )
    result_df = (
        query(spark, args.data, args.output)
        if accepts_output
        else query(spark, args.data)
    )
    if args.save:
        write_table(result_df, args.save)
    else:
        result_df.show()


def _build_options(options_cls: type[Options], args: Namespace) -> Options:
    """Build an options dataclass from matching CLI arguments, using its defaults for any that are omitted."""
    return options_cls(
        **{
            field.name: getattr(args, field.name)
            for field in fields(options_cls)
            if field.name in args
        }
    )


def _read_filing_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    responses_df = read_table(spark, args.data, "responses")
    if args.index_files:
        output = args.output if "output" in args else args.us_output
        return (
            read_filing_index(
                spark, args.index_files, f"{output.rstrip('/')}_index_quarantine"
            ),
            responses_df,
        )
    return read_table(spark, args.data, "index_lines"), responses_df


def _read_register_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.data, "register_pages")


def _add_data_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder that holds the landed tables"
    )


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to write")


def _add_days_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--days",
        type=int,
        default=1,
        help="how many of the latest days to take (default 1)",
    )


def _add_as_of_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="look back from this day, not the latest landed",
    )


def _add_period_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="span of a partition (default month)",
    )


def _add_direction_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--direction",
        choices=DIRECTIONS,
        help="keep every row and flag each side in its own columns",
    )


def _add_filing_input_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--index-files",
        nargs="+",
        help="read these raw index files, not the table index_lines",
    )


def _add_filter_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group(
        "US filters", argument_default=SUPPRESS
    ).add_argument
    add("--codes", help=f"transaction codes to keep (default {FilingOptions.codes})")
    add(
        "--ten-percent-only",
        action=BooleanOptionalAction,
        help="keep only ten-percent owners (default)",
    )
    add(
        "--keep-otc",
        action="store_true",
        help="also keep tickers that do not look exchange-listed",
    )
    add("--archive-url", help="address below which the responses were landed")
    add(
        "--min-cik-digits",
        type=int,
        help=f"shortest filer number (default {FilingOptions.min_cik_digits})",
    )
    add(
        "--true-values",
        type=lambda text: tuple(text.split(",")),
        help="ten-percent marks, such as true,1",
    )
    add(
        "--note-model",
        help="saved note price model, to use in place of a note's first number",
    )


def _add_register_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group(
        "register pages", argument_default=SUPPRESS
    ).add_argument
    add("--issuer", help="regular expression to find in the issuer, in any case")
    add("--start-page", type=int, help="first page to read (default 1)")
    add(
        "--max-pages",
        type=int,
        help=f"most pages to read (default {RegisterOptions.max_pages})",
    )
    add("--thousands", help="separator to remove from numeric cells (default a comma)")


def _add_flag_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group(
        "coordination test", argument_default=SUPPRESS
    ).add_argument
    add(
        "--by",
        choices=BASES,
        help=f"which day groups the trades (default {FlagOptions.by})",
    )
    add(
        "--abs-tol",
        type=float,
        help=f"price span that always passes (default {FlagOptions.abs_tol})",
    )
    add(
        "--pct-tol",
        type=float,
        help=f"span as a fraction of the median (default {FlagOptions.pct_tol})",
    )
    add(
        "--min-parties",
        type=int,
        help=f"fewest parties and prices (default {FlagOptions.min_parties})",
    )
    add(
        "--keep-history", action="store_true", help="also test superseded register rows"
    )
    add(
        "--prefer-revised",
        action=BooleanOptionalAction,
        help="Revised rows win over duplicates (default)",
    )


def _build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="lockstep", description=__doc__)
    subparsers = root.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_args: Callable[[ArgumentParser], None]
    ) -> Callable:
        parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(run=handler)
        for add_shared in shared_args:
            add_shared(parser)
        return parser.add_argument

    io_args = (_add_data_argument, _add_output_argument)
    filing_args = (_add_filing_input_arguments, _add_filter_arguments)
    us_ingest_args = (*io_args, _add_days_argument, _add_as_of_argument, *filing_args)
    fi_ingest_args = (*io_args, _add_days_argument, _add_register_arguments)

    add = add_command("ingest-us", _ingest_us, *us_ingest_args)
    add(
        "--max-lookback",
        type=int,
        default=MAX_LOOKBACK_DAYS,
        help="calendar days to look back (default %(default)s)",
    )

    add = add_command("backfill-us", _backfill_us, *io_args, *filing_args)
    add("--start", type=date.fromisoformat, required=True, help="first index day")
    add("--end", type=date.fromisoformat, help="last index day (default the first)")
    add("--redo", action="store_true", help="replace days that the table already has")
    add(
        "--trust-fetch-times",
        action="store_true",
        help="find replaced responses by status and fetched_at alone",
    )
    add(
        "--report",
        help="write a table here of the trades that this run recovered or took from another document",
    )

    add = add_command("ingest-fi", _ingest_fi, *fi_ingest_args)
    add("--stops", help="write a table here of the page at which each crawl stopped")

    add = add_command(
        "ingest",
        _ingest,
        _add_data_argument,
        _add_as_of_argument,
        *filing_args,
        _add_register_arguments,
    )
    add("--us-output", required=True, help="US CSV folder to write")
    add("--fi-output", required=True, help="Swedish CSV folder to write")
    add(
        "--us-days",
        type=int,
        default=3,
        help="latest index days to take (default %(default)s)",
    )
    add(
        "--fi-days",
        type=int,
        default=3,
        dest="days",
        help="latest publication days to take (default %(default)s)",
    )

    add = add_command("flag", _flag, _add_flag_arguments, _add_direction_argument)
    for market in ("us", "fi"):
        add(f"--{market}-input", help="CSV file or folder to flag")
        add(f"--{market}-output", help="CSV folder to write")
    add("--in-place", action="store_true", help="replace the inputs")

    add = add_command("flag-files", _flag_files, _add_flag_arguments)
    add("--market", choices=("us", "fi"), required=True)
    add("--input", required=True, help="Parquet table of files")
    add("--output", help="table to write")
    add("--in-place", action="store_true", help="replace the input")

    add_command(
        "daily-us",
        _daily_us,
        *us_ingest_args,
        _add_flag_arguments,
        _add_direction_argument,
    )
    add_command(
        "daily-fi",
        _daily_fi,
        *fi_ingest_args,
        _add_flag_arguments,
        _add_direction_argument,
    )

    add = add_command(
        "merge", _merge, *io_args, _add_period_argument, _add_flag_arguments
    )
    add("table", choices=("us-trades", "fi-register", "us-flags"))

    add = add_command(
        "stream",
        _stream,
        *io_args,
        _add_period_argument,
        _add_filter_arguments,
        _add_flag_arguments,
    )
    add("job", choices=_STREAM_JOBS)
    add("--every", help='keep running at this interval, such as "10 minutes"')
    add("--max-files", type=int, help="most files in one batch")

    add = add_command("score", _score, *io_args)
    add("kind", choices=SCORERS)
    add(
        "--model",
        required=True,
        help="folder in which a training query saved the model",
    )

    add = add_command("query", _query, _add_data_argument)
    add("name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s")
    add("--output", help="folder for the tables and files that the query writes")
    add("--save", help="write the result to this Parquet table")
    return root
