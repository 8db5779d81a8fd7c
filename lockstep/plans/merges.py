"""Incremental merges of overlapping loads into persistent tables.

Each merge rewrites only the date partitions affected by its batch and ends with a single commit. Merges
are idempotent, so an interrupted merge can be completed by rerunning it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day, period_label, to_utc_date
from lockstep.functions.sql import aliased_exprs, named_exprs
from lockstep.functions.urls import filing_year
from lockstep.operators.flagging import flag_us
from lockstep.operators.revisions import STATUS_RANK
from lockstep.operators.skew import lookup
from lockstep.operators.typed_trades import typed_fi_trades
from lockstep.options import FlagOptions, require
from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources.store import TableStore, partitions_of
from lockstep.sources.workspace import staged

_DELIVERY_KEY = ("accession_url", "loaded_at")
_NOTICE_KEY = (
    "issuer",
    "pub_day",
    "tx_date",
    "party",
    "nature",
    "price",
    "volume",
    "currency",
    "isin",
    "instrument",
)
_FLAG_STATE = "struct(coordinated, coordinated_buyers, coord_span_abs)"
_NO_FLAG_STATE = "cast(NULL AS struct<coordinated boolean, coordinated_buyers bigint, coord_span_abs double>)"

Reader = Callable[[str], DataFrame]


def refresh(
    store: TableStore,
    table: str,
    changed_keys: DataFrame,
    partition_by: str,
    recompute: Callable[[Reader], DataFrame],
) -> None:
    """Recompute the table's rows that match `changed_keys`, leaving all other rows unchanged.

    `recompute` receives a reader for the store's other tables, filtered to those keys. Those tables must
    use the same partitioning as this one. If it returns no rows for a key, that key's rows are deleted.
    """
    if not store.partitions(table):
        store.replace(table, recompute(store.read), partition_by)
        return
    affected_partitions = partitions_of(changed_keys, partition_by)

    def read_filtered(name: str, how: str = "semi") -> DataFrame:
        return lookup(
            store.read(name, affected_partitions),
            changed_keys.distinct(),
            changed_keys.columns,
            how,
            nulls_match=True,
        )

    store.replace(
        table,
        read_filtered(table, "anti").unionByName(recompute(read_filtered)),
        partition_by,
        affected_partitions,
    )


def merge_us_deliveries(
    store: TableStore, batch: DataFrame, period: str = "month"
) -> None:
    """Upsert complete deliveries into the "trades" table, keeping the latest delivery of each filing.

    A delivery is the set of rows sharing accession_url and loaded_at. The "deliveries" table, partitioned
    by filing year, tracks every delivery seen, so they can arrive out of order.
    """
    store.pin(period=period)
    require(
        "all" not in store.partitions("deliveries"),
        f"{store.path} has an older layout; merge into a new store",
    )
    load_period = period_label(to_utc_date("loaded_at"), period)
    incoming_keys = staged(batch.selectExpr(*_DELIVERY_KEY).distinct())
    year = filing_year("accession_url")
    existing_keys = store.read(
        "deliveries", partitions_of(incoming_keys, year), like=incoming_keys
    )
    matched_keys = lookup(existing_keys, incoming_keys, ["accession_url"], "semi")
    combined_keys = incoming_keys.selectExpr("*", "true AS is_new").unionByName(
        matched_keys.selectExpr("*", "false AS is_new")
    )
    affected_keys = staged(
        combined_keys.groupBy(*_DELIVERY_KEY).agg(
            *aliased_exprs(is_new="bool_and(is_new)")
        )
    )
    store.append("deliveries", affected_keys.filter("is_new").drop("is_new"), year)
    filing_stats = affected_keys.groupBy("accession_url").agg(
        *aliased_exprs(
            latest="max(struct(loaded_at, is_new))",
            first_seen="min(loaded_at)",
            seen="count(*)",
        )
    )
    affected_partitions = partitions_of(affected_keys, load_period)

    incoming = batch.selectExpr(
        "*", "timestamp(NULL) AS first_loaded_at", "bigint(NULL) AS deliveries"
    )
    existing = store.read("trades", affected_partitions, like=incoming)
    combined = incoming.selectExpr("*", "true AS is_new").unionByName(
        existing.selectExpr("*", "false AS is_new")
    )
    # Keep the latest delivery of each affected filing, taking it from the batch only if that delivery is new.
    merged = (
        lookup(combined, filing_stats, ["accession_url"], "left")
        .filter("latest IS NULL OR latest = struct(loaded_at, is_new)")
        .withColumns(
            named_exprs(
                first_loaded_at="coalesce(first_seen, first_loaded_at)",
                deliveries="coalesce(seen, deliveries)",
            )
        )
    )
    store.replace(
        "trades",
        merged.drop("is_new", "latest", "first_seen", "seen"),
        load_period,
        affected_partitions,
    )
    store.commit()


def merge_register_rows(
    store: TableStore, batch: DataFrame, period: str = "month"
) -> None:
    """Upsert extracted page rows into the "notices" table, keeping the latest version of each notice.

    The "sightings" table holds the top-ranked observation per notice and crawl, so each crawl is counted once.
    """
    store.pin(period=period)
    pub_period = period_label("pub_day", period)
    # min() over this struct selects the latest observation, breaking ties by status rank and then position.
    sort_key = f"struct(-unix_micros(fetched_at) AS age, -{STATUS_RANK} AS worse, crawl_id, page, row_no, status)"
    crawl_aggs = aliased_exprs(
        best=f"min({sort_key})",
        first_seen_at="min(fetched_at)",
        last_seen_at="max(fetched_at)",
    )
    appended = store.append(
        "sightings",
        typed_fi_trades(batch).groupBy(*_NOTICE_KEY, "crawl_id").agg(*crawl_aggs),
        pub_period,
    )

    def recompute_notices(read: Reader) -> DataFrame:
        history_aggs = {
            "first_seen_at": "min(first_seen_at)",
            "last_seen_at": "max(last_seen_at)",
            "crawls": "count(DISTINCT crawl_id)",
        }
        merged = (
            read("sightings")
            .groupBy(*_NOTICE_KEY)
            .agg(*aliased_exprs(best="min(best)", **history_aggs))
        )
        return merged.selectExpr(
            "best.crawl_id",
            "best.page",
            "best.row_no",
            *_NOTICE_KEY,
            "best.status",
            *history_aggs,
        )

    refresh(
        store,
        "notices",
        appended.selectExpr(*_NOTICE_KEY),
        pub_period,
        recompute_notices,
    )
    store.commit()


def merge_and_flag_us(
    store: TableStore,
    batch: DataFrame,
    options: FlagOptions = FlagOptions(),
    period: str = "month",
) -> None:
    """Insert the batch's new rows into the "flagged" table and recompute the flags of their groups.

    A late-arriving row can set or clear the flags of existing rows in its group, so those are re-evaluated too.
    """
    store.pin(options=options, period=period)
    basis = "filing" if options.by == "publication" else "trade"
    partition_by = period_label(f"{basis}_day", period)
    new_rows = batch.selectExpr(
        "*",
        f"{iso_day(f'{basis}_date')} AS {basis}_day",
        f"{_NO_FLAG_STATE} AS earlier",
    )
    if store.version:
        existing_ids = store.read(
            "flagged", partitions_of(new_rows, partition_by)
        ).select("row_id")
        new_rows = staged(new_rows.join(existing_ids, "row_id", "anti"))
        if new_rows.isEmpty():
            return

    def recompute_flags(read: Reader) -> DataFrame:
        trades = new_rows
        if store.version:
            existing = read("flagged").withColumns(named_exprs(earlier=_FLAG_STATE))
            trades = new_rows.unionByName(existing.drop("merge_no", *FLAG_COLUMNS))
        return flag_us(trades, options).selectExpr(
            "*", f"{store.version + 1} AS merge_no"
        )

    refresh(
        store,
        "flagged",
        new_rows.select("issuer", f"{basis}_day"),
        partition_by,
        recompute_flags,
    )
    store.commit()


def last_flag_changes(store: TableStore) -> DataFrame:
    """Return the "flagged" table with each row's outcome in the latest merge: 'inserted', 'updated' or 'kept'."""
    flagged = store.read("flagged").withColumns(
        named_exprs(earlier=f"if(merge_no = {store.version}, earlier, {_FLAG_STATE})")
    )
    outcome = f"CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = {_FLAG_STATE} THEN 'kept' ELSE 'updated' END"
    return flagged.withColumns(
        named_exprs(was_coordinated="earlier.coordinated", outcome=outcome)
    ).drop("earlier", "merge_no")
