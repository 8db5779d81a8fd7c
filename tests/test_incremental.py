"""Tests that merge and streaming results are independent of batching, batch order, replays and restarts."""

import os
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from lockstep.cli import main
from lockstep.operators.register_pages import extract_register_rows
from lockstep.plans.merges import (
    last_flag_changes,
    merge_and_flag_us,
    merge_register_rows,
    merge_us_deliveries,
)
from lockstep.queries.catalog import QUERIES
from lockstep.sources.store import MAX_FOLDERS, TableStore
from lockstep.sources.tables import stream_table
from lockstep.streaming import flags
from tests.brute_force import compute_expected_rows
from tests.builders import (
    DAY,
    document,
    filing_folder_url,
    form4,
    index_line,
    index_page,
    response,
    us_trade,
)
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_df,
    append_records,
    read_records,
    collect_records,
    values,
)

# Input tables that each streaming query reads incrementally.
STREAM_INPUT_TABLES = {
    "stream_us_ingest": ["index_lines"],
    "stream_filing_documents": ["index_lines", "responses"],
    "stream_fi_ingest": ["register_pages"],
    "stream_fetch_health": ["responses"],
    "stream_us_flags": ["us_trades"],
    "stream_us_closed_days": ["us_trades"],
    "stream_fi_flags": ["fi_trades"],
}


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_tables, tmp_path, stopped_at, monkeypatch, name
):
    tables = {
        table: read_records(odd_tables, table) for table in STREAM_INPUT_TABLES[name]
    }
    for records in tables.values():
        Random(4).shuffle(records)
        if name == "stream_us_closed_days":
            records.sort(key=lambda row: row["loaded_at"].date())
    if name == "stream_us_ingest":
        append_records(tmp_path, "responses", read_records(odd_tables, "responses"))

    def run_batch(batch_index):
        for table, records in tables.items():
            append_records(
                tmp_path,
                table,
                records[
                    len(records)
                    * batch_index
                    // 3 : len(records)
                    * (batch_index + 1)
                    // 3
                ],
            )
        return QUERIES[name](spark, str(tmp_path), str(tmp_path / "store"))

    def fail_after_second_commit(store, original_commit=TableStore.commit):
        original_commit(store)
        assert store.version < 2, "stopped by the test"

    with stopped_at("store/commits/0*1.json$"):
        run_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(TableStore, "commit", fail_after_second_commit)
        run_batch(1)
    assert_same_rows(
        collect_records(run_batch(2)), compute_expected_rows(name, odd_tables)
    )
    # Days are closed in a separate commit.
    assert TableStore(spark, str(tmp_path / "store")).version == 3 + (
        name == "stream_us_closed_days"
    )


def test_late_file_is_read_regardless_of_modification_time(spark, tmp_path):
    def run_and_get_response_counts():
        return values(
            QUERIES["stream_fetch_health"](
                spark, str(tmp_path), str(tmp_path / "store")
            ),
            "response_count",
        )

    append_records(tmp_path, "responses", [form4(1)])
    assert run_and_get_response_counts() == [1]
    append_records(tmp_path, "responses", [form4(2)])
    os.utime(tmp_path / "responses.parquet" / "0001.parquet", (1e9, 1e9))
    assert run_and_get_response_counts() == [2]


def test_stream_reads_date_partitioned_table(spark, tmp_path):
    append_records(tmp_path, "responses", [form4(1)])
    lines_df = make_df(spark, "index_lines", [index_line(1)])
    lines_df.write.partitionBy("index_date").parquet(
        str(tmp_path / "index_lines.parquet")
    )
    assert values(QUERIES["stream_us_ingest"](spark, str(tmp_path)), "index_date") == [
        DAY
    ]


def test_late_outlier_retracts_live_alert(spark, tmp_path):
    def run_batch(*trades):
        append_records(tmp_path, "us_trades", trades)
        return values(
            QUERIES["stream_us_flags"](spark, str(tmp_path), str(tmp_path / "store")),
            "side",
        )

    assert run_batch(*(us_trade(buyer, code) for buyer in "ab" for code in "PS")) == [
        "buy",
        "sell",
    ]
    assert run_batch(us_trade("c", price="99")) == ["sell"]


def test_staging_folders_of_completed_batches_are_reported_as_unused(spark, tmp_path):
    def list_staging_folders():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir"), "lockstep").rglob("stage-*")
        )

    existing_folders = list_staging_folders()
    append_records(tmp_path, "us_trades", [us_trade("a"), us_trade("b")])
    QUERIES["stream_us_flags"](spark, str(tmp_path), str(tmp_path / "store"))
    unused_folders = TableStore(spark, str(tmp_path / "store")).unused_folders()
    assert (
        {str(path.parent) for path in list_staging_folders() - existing_folders}
        == set(unused_folders)
        != set()
    )


def test_late_response_appends_one_document_and_compaction_drops_resolved_state(
    spark, tmp_path, settings
):
    def run_batch(*responses):
        append_records(tmp_path, "responses", responses)
        documents_df = QUERIES["stream_filing_documents"](
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return values(documents_df, "found_by"), TableStore(
            spark, str(tmp_path / "store")
        )

    append_records(tmp_path, "index_lines", map(index_line, (1, 2, 3)))
    found_by, before = run_batch(
        form4(1),
        response(f"{filing_folder_url(2)}/primary_doc.xml", document()),
        index_page(3, "a.xml"),
    )
    assert (found_by, before.read("links").count()) == (["form4", "primary_doc"], 1)

    found_by, after = run_batch(form4(2))
    assert (found_by, after.read("documents").count()) == (["form4", "form4"], 3)
    assert set(before.read("documents").inputFiles()) < set(
        after.read("documents").inputFiles()
    )

    with settings({MAX_FOLDERS: "0"}):
        found_by, compacted = run_batch(
            response(f"{filing_folder_url(3)}/a.xml", document())
        )
    assert found_by == ["form4", "form4", "index_page"]
    assert [
        compacted.read(table).count() for table in ("documents", "links", "candidates")
    ] == [3, 0, 0]


def test_continuous_run_closes_days_after_each_backlog(spark, tmp_path, monkeypatch):
    sleep_calls = []

    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        if sleep_calls[1:]:
            raise InterruptedError
        append_records(
            tmp_path, "us_trades", [us_trade("c", loaded_at=LANDED_AT.replace(day=20))]
        )

    append_records(tmp_path, "us_trades", [us_trade("a"), us_trade("b")])
    monkeypatch.setattr(flags, "sleep", fake_sleep)
    with pytest.raises(InterruptedError):
        flags.run_final_us_alerts(
            stream_table(spark, str(tmp_path), "us_trades"),
            f"{tmp_path}/out",
            every="2 minutes",
        )
    assert sleep_calls == [120, 120]
    assert values(TableStore(spark, f"{tmp_path}/out").read("alerts"), "parties") == [2]


def test_closed_days_do_not_depend_on_modification_times_or_batch_sizes(
    spark, tmp_path
):
    later_trades = [
        us_trade(buyer, filing_date="2025-08-20", loaded_at=LANDED_AT.replace(day=20))
        for buyer in "cd"
    ]
    append_records(tmp_path, "us_trades", [us_trade("a"), us_trade("b")])
    append_records(tmp_path, "us_trades", later_trades)
    os.utime(tmp_path / "us_trades.parquet" / "0001.parquet", (1e9, 1e9))
    assert (
        main(
            f"stream us-closed-days --data {tmp_path} --output {tmp_path}/store --max-files 1".split()
        )
        == 0
    )
    store = TableStore(spark, str(tmp_path / "store"))
    assert values(store.read("alerts"), "filing_day", "parties") == [(DAY, 2)]
    assert (
        store.notes["batch"],
        store.read("set_aside").count(),
        store.read("open").count(),
    ) == (1, 0, 2)


def test_closed_day_is_final_and_late_rows_are_quarantined(spark, tmp_path):
    def run_batch(*trades):
        append_records(tmp_path, "us_trades", trades)
        return values(
            QUERIES["stream_us_closed_days"](
                spark, str(tmp_path), str(tmp_path / "store")
            ),
            "parties",
        )

    cutoff = LANDED_AT.replace(day=16, hour=0)
    assert (
        run_batch(
            us_trade("a"), us_trade("b", loaded_at=cutoff - timedelta(microseconds=1))
        )
        == []
    )
    assert run_batch(
        us_trade("late", price="99", loaded_at=cutoff),
        us_trade("undated", filing_date=None),
    ) == [2]
    assert run_batch(us_trade("stray"), us_trade("straggler")) == [2]
    store = TableStore(spark, str(tmp_path / "store"))
    assert values(store.read("set_aside"), "reason") == [
        "late",
        "out_of_order",
        "out_of_order",
        "undated",
    ]
    assert store.read("open").isEmpty()


def test_delivery_merge_is_order_independent_and_idempotent(
    spark, tmp_path, stopped_at
):
    def make_delivery(days_ago, *row_ids, accession_url="a"):
        loaded_at = LANDED_AT - timedelta(days=days_ago)
        return [
            us_trade(row_id=row_id, loaded_at=loaded_at, accession_url=accession_url)
            for row_id in row_ids
        ]

    def merge(batch):
        merge_us_deliveries(
            TableStore(spark, str(tmp_path)), make_df(spark, "us_trades", batch)
        )

    def read_stored_trades():
        return values(
            TableStore(spark, str(tmp_path)).read("trades"),
            "row_id",
            "deliveries",
            "month(first_loaded_at)",
        )

    middle = make_delivery(30, 1, 2, 3) + make_delivery(30, 9, accession_url="b")
    newest = make_delivery(0, 4, 5)
    oldest = make_delivery(60, 6)
    merge(middle)
    with stopped_at("2.json$"):
        merge(newest)
    assert read_stored_trades() == [(1, 1, 7), (2, 1, 7), (3, 1, 7), (9, 1, 7)]
    for batch in (newest, oldest + newest, middle):
        merge(batch)
    assert read_stored_trades() == [(4, 3, 6), (5, 3, 6), (9, 1, 7)]


def test_crawl_merge_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    pages_df = make_df(
        spark, "register_pages", read_records(odd_tables, "register_pages")
    )
    store = TableStore(spark, str(tmp_path))
    for crawl_ids in ("1, 4", "0, 5, 4", "2, 3, 1"):
        merge_register_rows(
            store, extract_register_rows(pages_df.filter(f"crawl_id IN ({crawl_ids})"))
        )
    assert_same_rows(
        collect_records(store.read("notices")),
        compute_expected_rows("fi_register_upsert", odd_tables),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, stopped_at):
    def merge(batch):
        merge_and_flag_us(
            TableStore(spark, str(tmp_path)),
            make_df(spark, "us_trades", batch),
            period="day",
        )
        return TableStore(spark, str(tmp_path))

    before = merge(
        [
            us_trade(buyer, filing_date=day)
            for day in ("2025-08-11", "2025-08-12")
            for buyer in "ab"
        ]
    )
    outlier_batch = [us_trade("c", price="99", row_id=5)]
    with stopped_at("2.json$"):
        merge(outlier_batch)
    for after in (merge(outlier_batch), merge(outlier_batch)):
        changes = values(
            last_flag_changes(after), "outcome", "was_coordinated", "coordinated"
        )
        assert changes == [
            ("inserted", None, False),
            *[("kept", True, True)] * 2,
            *[("updated", True, False)] * 2,
        ]
        assert (
            after.read("flagged", ["2025-08-11"]).inputFiles()
            == before.read("flagged", ["2025-08-11"]).inputFiles()
        )
