"""Streaming jobs that update coordination flags as trades arrive."""

from datetime import date
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lockstep.analytics.groups import US_GROUP_KEYS
from lockstep.functions.dates import iso_day, period_label, to_utc_date
from lockstep.operators.coordination import coordinated_groups
from lockstep.operators.flagging import flag_fi
from lockstep.operators.typed_trades import typed_fi_trades, typed_us_trades
from lockstep.options import FlagOptions, require
from lockstep.plans.merges import Reader, refresh
from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources.store import TableStore
from lockstep.sources.workspace import staged, working_in
from lockstep.streaming.sink import start_store_sink


def stream_us_alerts(
    trades: DataFrame,
    path: str,
    options: FlagOptions = FlagOptions(),
    period: str = "month",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row in "alerts" per coordinated (side, issuer, day) group, based on all trades so far.

    Only groups affected by a micro-batch are re-evaluated. A group's alert is deleted if it no longer qualifies.
    """
    day_column = "filing_day" if options.by == "publication" else "trade_day"
    group_keys = ["side", "issuer", day_column]
    partition_expr = period_label(day_column, period)

    def compute_alerts(read: Reader) -> DataFrame:
        coordinated_df = coordinated_groups(read("trades"), group_keys, "us", options)
        return coordinated_df.selectExpr(
            *group_keys, "parties", "trades", "span_abs", "span_pct"
        )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(options=options, period=period)
        new_trades = store.append("trades", batch_df, partition_expr)
        refresh(
            store,
            "alerts",
            new_trades.selectExpr(*group_keys),
            partition_expr,
            compute_alerts,
        )

    keyed_trades = (
        typed_us_trades(trades)
        .selectExpr(*group_keys, "party", "price")
        .dropna(subset=group_keys)
    )
    return start_store_sink(keyed_trades, path, process_batch, every)


def run_final_us_alerts(
    trades: DataFrame,
    path: str,
    options: FlagOptions = FlagOptions(),
    grace_days: int = 4,
    every: str | None = None,
) -> None:
    """Append each coordinated (issuer, filing day) group to "alerts" exactly once, after its day closes.

    A day closes at 00:00 UTC `grace_days` later, measured against the maximum loaded_at seen so far. Its buys
    are buffered in "open" until then. Days are finalized only after all available files have been
    stored, so results do not depend on file order or batch size. If `every` is set, such as
    "10 minutes", the run repeats indefinitely at that interval.

    Rows are quarantined in "set_aside" if they are undated, late (loaded after their day closed) or out_of_order
    (loaded on time, but received after an earlier run closed their day). Spark's watermark is unsuitable here
    because it would advance with the filing days in the data, so one mistyped year would close every day.
    """
    require(options.by == "publication", "Only filing days can be closed")
    spark = trades.sparkSession
    interval_seconds = (
        every and spark.sql(f"SELECT INTERVAL {every}").first()[0].total_seconds()
    )

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(options=options, grace_days=grace_days)
        closed_through = store.notes.setdefault("closed_through", date.min.isoformat())
        cutoff_expr = f"{to_utc_date('loaded_at')} - {grace_days:d}"
        due_through = (
            batch_df.selectExpr(f"string(max({cutoff_expr}))").first()[0]
            or closed_through
        )
        store.notes["due_through"] = max(
            due_through, store.notes.get("due_through", closed_through)
        )

        filing_day_expr = iso_day("filing_date")
        reason_expr = f"""CASE
            WHEN {filing_day_expr} IS NULL THEN 'undated'
            WHEN {filing_day_expr} <= {cutoff_expr} THEN 'late'
            WHEN {filing_day_expr} <= DATE'{closed_through}' THEN 'out_of_order'
        END"""
        classified_df = batch_df.selectExpr("*", f"{reason_expr} AS reason")
        store.append(
            "set_aside", classified_df.filter("reason IS NOT NULL").hint("rebalance")
        )
        buys = typed_us_trades(classified_df).filter("reason IS NULL AND side = 'buy'")
        store.append(
            "open",
            buys.selectExpr(*US_GROUP_KEYS, "party", "price"),
            period_label("filing_day"),
        )

    while True:
        start_store_sink(trades, path, process_batch).awaitTermination()
        _finalize_due_days(TableStore(spark, path), options)
        if not every:
            return
        sleep(interval_seconds)


def _finalize_due_days(store: TableStore, options: FlagOptions) -> None:
    due_through = store.notes.get("due_through")
    if due_through is None or (
        due_through == store.notes["closed_through"] and "alerts" in store.tables()
    ):
        return
    months = [month for month in store.partitions("open") if month <= due_through]
    pending_buys = store.read("open", months)
    is_due = f"filing_day <= DATE'{due_through}'"
    with working_in(store.working_folder()):
        alerts = coordinated_groups(
            pending_buys.filter(is_due), US_GROUP_KEYS, "us", options
        )
        store.append(
            "alerts",
            alerts.selectExpr(
                *US_GROUP_KEYS, "parties", "trades", "span_abs", "median_price"
            ),
        )
    store.replace(
        "open", pending_buys.filter(f"NOT {is_due}"), period_label("filing_day"), months
    )
    store.notes["closed_through"] = due_through
    store.commit()


def stream_fi_buys(
    rows: DataFrame,
    path: str,
    options: FlagOptions = FlagOptions(),
    period: str = "month",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a "buys" table of deduplicated, flagged Swedish buys from all rows so far.

    Deduplicating new rows against the stored record gives the same result as deduplicating the full
    history, so superseded rows do not need to be retained.
    """
    day_column = "pub_day" if options.by == "publication" else "tx_day"

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.pin(options=options, period=period)
        batch_df = staged(batch_df)

        def merge_and_flag(read: Reader) -> DataFrame:
            return flag_fi(
                (
                    batch_df.unionByName(read("buys").drop(*FLAG_COLUMNS))
                    if store.version
                    else batch_df
                ),
                options,
            )

        refresh(
            store,
            "buys",
            batch_df.select("issuer", day_column),
            period_label(day_column, period),
            merge_and_flag,
        )

    return start_store_sink(
        typed_fi_trades(rows).filter("is_buy"), path, process_batch, every
    )
