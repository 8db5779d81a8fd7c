"""Tests for jobs that read the archive through a catalogue: backfill repair, streaming and daily run replay."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from lockstep.analytics.replay import replay_daily_runs
from lockstep.cli import main
from lockstep.operators import catalogue
from lockstep.operators.filing_documents import filter_by_fetch_ranges
from lockstep.operators.us_trades import ParsedFilings
from lockstep.options import FilingOptions
from lockstep.plans.us_ingest import backfill_us, repair_us
from lockstep.sources.store import MAX_FOLDERS, TableStore
from lockstep.sources.tables import read_table
from tests import builders as make
from tests.builders import DAY
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    make_df,
    append_records,
    collect_records,
    values,
)

DAYS = [DAY - timedelta(days=days_ago) for days_ago in range(7, -1, -1)]
# Deliberately truncated to produce malformed XML.
TRUNCATED_DOCUMENT = make.document()[:80]
EXTERNAL_URL = "https://filings.example/shared/late.xml"


def make_document_with_price(price, name="North Fund LP"):
    return make.document(make.owner(name), make.transaction(price=price))


def make_throttled_response(response):
    return response | {"status": 503, "content_type": None, "body": None}


def make_primary_doc_response(number, body):
    return make.response(f"{make.filing_folder_url(number)}/primary_doc.xml", body)


def test_repair_matches_full_run_and_rewrites_only_changed_partitions(
    spark, tmp_path, stopped_at, calls_of
):
    unchanged = [
        make.form4(0),
        make.index_page(3, EXTERNAL_URL),
        make_primary_doc_response(4, make_document_with_price("4")),
        make_primary_doc_response(5, make_document_with_price("5")),
    ]
    initial = [
        make_throttled_response(make.form4(1)),
        make.form4(2, TRUNCATED_DOCUMENT),
        make.form4(6, make_document_with_price("6")),
        make.form4(7),
    ]
    updated = [
        make.form4(1),
        make.form4(2),
        make.response(EXTERNAL_URL, make_document_with_price("3")),
        make.form4(4),
    ]
    updated += [
        make.form4(5, "<other/>"),
        make.form4(6, make_document_with_price("6.5")),
        make_throttled_response(make.form4(7)),
    ]
    lines = make_df(
        spark,
        "index_lines",
        [make.index_line(number, day) for number, day in enumerate(DAYS)],
    )
    path = str(tmp_path)
    responses = make_df(spark, "responses", unchanged + updated)

    def read_trades(*days):
        return TableStore(spark, path).read("trades", [day.isoformat() for day in days])

    backfill_us(
        lines, make_df(spark, "responses", unchanged + initial), path, DAYS[0], DAY
    )
    original_files = read_trades(DAYS[0]).inputFiles()
    parse_calls = calls_of(catalogue, "extract_ownership")
    with stopped_at(f"{tmp_path.name}/commits/0*3.json$"):
        repair_us(lines, responses, path, DAYS[0], DAY, days_per_commit=4)
    assert values(read_trades(*DAYS), "index_date", "price") == list(
        zip(DAYS, [10, 10, 10, 3, 10, 5, 6, 10])
    )

    repaired = repair_us(lines, responses, path, DAYS[0], DAY)
    outcomes = {
        0: "kept",
        1: "recovered",
        2: "recovered",
        3: "recovered",
        4: "replaced",
        6: "kept",
    }
    assert values(repaired, "int(right(accession_url, 1))", "outcome") == list(
        outcomes.items()
    )
    assert_same_rows(
        collect_records(read_trades(*DAYS)),
        collect_records(ParsedFilings.of(lines, responses).trades()),
    )
    assert read_trades(DAYS[0]).inputFiles() == original_files

    assert set(values(repair_us(lines, responses, path, DAYS[0], DAY), "outcome")) == {
        "kept"
    }
    assert TableStore(spark, path).version == 3
    assert [values(bodies, "url") for bodies in parse_calls] == [
        sorted(response["url"] for response in updated)
    ]
    assert values(TableStore(spark, path).read("quarantine"), "body") == [
        TRUNCATED_DOCUMENT
    ]


def test_backfill_command_reports_trades_recovered_by_refetch(spark, tmp_path):
    refetched = make.form4(2) | {"fetched_at": LANDED_AT + timedelta(days=40)}
    for crawl, response in (
        ("first", make.form4(2, TRUNCATED_DOCUMENT)),
        ("second", refetched),
    ):
        append_records(
            tmp_path / crawl, "index_lines", [make.index_line(1), make.index_line(2)]
        )
        append_records(tmp_path / crawl, "responses", [make.form4(1), response])
        command = f"backfill-us --data {tmp_path}/{crawl} --output {tmp_path}/store --start {DAY} --trust-fetch-times"
        assert main([*command.split(), "--report", f"{tmp_path}/report"]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/report"), "xml_url", "outcome") == [
        (refetched["url"], "recovered")
    ]


@pytest.mark.parametrize(("max_folders", "versions_kept"), [("64", 2), ("1", 1)])
def test_reverted_response_is_not_duplicated(
    spark, tmp_path, settings, max_folders, versions_kept
):
    stored_catalogue = catalogue.StoredCatalogue(spark, str(tmp_path))
    other_year = make.response(
        make.filing_folder_url(1).replace("-25-", "-19-") + "/form4.xml", "<other/>"
    )
    with settings({MAX_FOLDERS: max_folders}):
        for price in ("1", "2", "1"):
            stored_catalogue.refresh(
                make_df(
                    spark,
                    "responses",
                    [make.form4(1, make_document_with_price(price)), other_year],
                )
            )
    filings = spark.sql(f"SELECT '{make.filing_folder_url(1)}' AS accession_url")
    assert values(
        stored_catalogue.parsed(stored_catalogue.resolve(filings)), "transactions.price"
    ) == [["1"]]
    assert values(stored_catalogue.addresses(filings, "accession_url"), "url") == [
        make.form4(1)["url"]
    ]
    assert TableStore(spark, str(tmp_path)).read("documents").count() == versions_kept


def test_address_files_are_sorted_by_is_usable(spark, tmp_path):
    stored_catalogue = catalogue.StoredCatalogue(spark, str(tmp_path))
    for success_interval in (2, 3):
        archive = [
            (
                make_throttled_response(make.form4(n))
                if n % success_interval
                else make.form4(n)
            )
            for n in range(60)
        ]
        archive += [
            make.form4(0),
            make.form4(60, None),
            make.response(None, "<other/>"),
        ]
        stored_catalogue.refresh(make_df(spark, "responses", archive))
        addresses = TableStore(spark, str(tmp_path)).read("addresses")
        assert addresses.filter("is_ownership").count() == 60 // success_interval
        for file in addresses.inputFiles():
            usable_flags = (
                pq.ParquetFile(file.removeprefix("file://"))
                .read()["is_usable"]
                .drop_null()
                .to_pylist()
            )
            assert usable_flags == sorted(usable_flags)


def test_appended_refetch_supersedes_previous_response(spark, tmp_path):
    lines = make_df(spark, "index_lines", [make.index_line(1)])
    original = make.form4(1, TRUNCATED_DOCUMENT)
    responses = make_df(
        spark,
        "responses",
        [original, make.form4(1) | {"fetched_at": LANDED_AT + timedelta(hours=1)}],
    )
    assert backfill_us(
        lines, make_df(spark, "responses", [original]), f"{tmp_path}/old", DAY
    ).isEmpty()
    for store in ("old", "old", "new"):
        assert values(
            backfill_us(lines, responses, f"{tmp_path}/{store}", DAY), "price"
        ) == [10]


def test_single_day_backfill_reads_only_its_fetch_range_and_linked_files(
    spark, tmp_path, calls_of
):
    def backdate(response, days):
        return response | {"fetched_at": LANDED_AT - timedelta(days=days)}

    lines = make_df(spark, "index_lines", [make.index_line(1)])
    parse_calls = calls_of(catalogue, "extract_ownership")
    page = make.index_page(1, make.form4(7)["url"])
    for price in (7, 7, 8):
        archive = make_df(
            spark,
            "responses",
            [
                page,
                backdate(make.form4(8), 30),
                backdate(make.form4(7, make_document_with_price(price)), 60),
            ],
        )
        assert values(backfill_us(lines, archive, str(tmp_path), DAY), "price") == [
            price
        ]
    assert [values(bodies, "url") for bodies in parse_calls] == [
        [page["url"]],
        *[[make.form4(7)["url"]]] * 2,
    ]


def test_small_batch_does_not_shuffle_unrelated_addresses(
    spark, tmp_path, settings, stored_steps, plan_of
):
    archive = [
        *map(make.form4, range(2, 2000)),
        make.index_page(1, EXTERNAL_URL),
        make.response(EXTERNAL_URL, make_document_with_price("3")),
    ]
    stored_catalogue = catalogue.StoredCatalogue(spark, str(tmp_path))
    stored_catalogue.refresh(make_df(spark, "responses", archive))
    stored_steps.clear()
    # The batch fits under this broadcast threshold, but the year's addresses do not.
    with settings({"spark.sql.autoBroadcastJoinThreshold": "6000"}):
        lines = make_df(
            spark, "index_lines", [make.index_line(1), make.index_line(2)]
        ).coalesce(1)
        assert values(
            ParsedFilings.in_catalogue(
                lines, stored_catalogue, FilingOptions()
            ).trades(),
            "price",
        ) == [3, 10]
        plans = [
            plan_of(df)
            for df in stored_steps
            if "/data/addresses-" in "".join(df.inputFiles())
        ]
    folder_plan, linked_files_plan = plans
    assert "BroadcastHashJoin" in folder_plan and "hashpartitioning" not in folder_plan
    assert (
        "BroadcastHashJoin" in linked_files_plan
        and linked_files_plan.count("hashpartitioning") == 1
    )


def test_large_repair_resolves_links_once_and_preserves_file_parallelism(
    spark, tmp_path, settings, calls_of
):
    updated = [
        *map(make.form4, range(1, 60)),
        make.index_page(0, EXTERNAL_URL),
        make.response(EXTERNAL_URL, make_document_with_price("3")),
    ]
    initial = [
        make_throttled_response(response) if i % 3 == 0 else response
        for i, response in enumerate(updated)
    ]
    lines = make_df(spark, "index_lines", map(make.index_line, range(50)))
    path = str(tmp_path)
    link_calls = calls_of(catalogue.documents, "filing_links")
    # Neither the filings nor the changed addresses fit under this broadcast threshold.
    with settings({"spark.sql.autoBroadcastJoinThreshold": "64"}):
        backfill_us(
            lines, make_df(spark, "responses", initial).repartition(4), path, DAY
        )
        assert (
            len(TableStore(spark, f"{path}/catalogue").read("documents").inputFiles())
            == 4
        )
        repaired = repair_us(lines, make_df(spark, "responses", updated), path, DAY)
        outcomes = [
            (number, 10, "recovered" if number % 3 == 1 else "kept")
            for number in range(1, 50)
        ]
        assert values(repaired, "int(right(accession_url, 2))", "price", "outcome") == [
            (0, 3, "recovered"),
            *outcomes,
        ]
    assert len(link_calls) == 2


def test_backfill_avoids_redundant_table_scans(
    spark, tmp_path, settings, stored_steps, calls_of, plan_of
):
    append_records(tmp_path, "index_lines", [make.index_line(1), make.index_line(2)])
    append_records(
        tmp_path,
        "responses",
        [
            make.form4(1),
            make.index_page(2, EXTERNAL_URL),
            make.response(EXTERNAL_URL, make_document_with_price("3")),
        ],
    )
    lines, responses = (
        read_table(spark, str(tmp_path), name) for name in ("index_lines", "responses")
    )
    collect_calls, is_empty_calls = (
        calls_of(type(lines), action) for action in ("collect", "isEmpty")
    )
    partition_lookups = calls_of(catalogue, "partitions_of")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "64"}):
        trades = backfill_us(lines, responses, f"{tmp_path}/store", DAY)
        plans = "".join(
            plan_of(df.select("*"))
            for df in [*stored_steps, *collect_calls, *is_empty_calls]
        )
    assert values(trades, "price") == [3, 10]
    assert [
        plans.count(table) for table in ("index_lines.parquet", "responses.parquet")
    ] == [1, 2]
    assert sum("/data/addresses-" in line for line in plans.splitlines()) == 3
    assert not partition_lookups


def test_edge_case_inputs_produce_expected_trades_and_digests(
    spark, tmp_path, calls_of
):
    lines = [
        make.index_line(1),
        make.index_line(1),
        make.index_line(2, DAYS[0]),
        make.index_line(3, DAYS[1], "8-K"),
    ]
    lines += [
        {"index_date": DAYS[2], "line": ""},
        {"index_date": DAYS[3], "line": None},
    ]
    # The standard filename takes precedence, so the link into another filing's folder need not be followed.
    unused_response = make.form4(7, make_document_with_price("7")) | {
        "fetched_at": LANDED_AT - timedelta(days=60)
    }
    responses = [
        make.form4(1),
        make.form4(1),
        make.index_page(1, unused_response["url"]),
        unused_response,
        make.form4(2, None),
    ]
    responses = make_df(
        spark,
        "responses",
        [*responses, make.response(None, make_document_with_price("9"))],
    )
    path = str(tmp_path)
    parse_calls = calls_of(catalogue, "extract_ownership")

    # The join fans out: two copies of the index line match two copies of its document.
    assert (
        values(
            backfill_us(
                make_df(spark, "index_lines", lines), responses, path, DAYS[0], DAY
            ),
            "price",
        )
        == [10] * 4
    )
    assert [
        unused_response["url"] in values(bodies, "url") for bodies in parse_calls
    ] == [False]
    digests = TableStore(spark, path).notes["digests"]
    assert set(digests) == {str(DAYS[0]), str(DAYS[1]), str(DAY)}
    unresolved_digest = spark.sql(
        f"SELECT string(xxhash64(DATE '{DAYS[0]}', '{make.filing_folder_url(2)}'))"
    ).first()[0]
    assert (digests[str(DAYS[0])], digests[str(DAYS[1])]) == (unresolved_digest, "0")

    withdrawn = make_df(spark, "index_lines", [make.index_line(1, form="8-K")])
    assert backfill_us(withdrawn, responses, path, DAYS[0], DAY).isEmpty()


def test_fetch_ranges_exclude_gap_before_late_refetch(spark):
    archive = spark.range(300).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS fetched_at"
    )
    assert values(
        filter_by_fetch_ranges(archive, archive.filter("id IN (3, 4, 250)")), "id"
    ) == [3, 4, 250]
    matched_ids = values(
        filter_by_fetch_ranges(
            archive, archive.filter("id < 60 AND id % 2 = 0 OR id = 250")
        ),
        "id",
    )
    assert {*range(0, 60, 2), 250} <= set(matched_ids) <= {*range(59), 250}


def test_replay_uses_only_data_available_as_of_each_run(spark):
    def with_fetch_day(response, day):
        return response | {"fetched_at": LANDED_AT - timedelta(days=7 - day)}

    # Each filing is (index day, buyer, price, document fetch day).
    filings = [(0, "A LP", "5", 0), (0, "B LP", "5", 1), (0, "C LP", "5", 2)]
    filings += [
        (1, "A LP", "5", 1),
        (1, "B LP", "5", 1),
        (1, "C LP", "9", 2),
        (2, "A LP", "5", 2),
        (2, "B LP", "5", 7),
    ]
    filings += [(4, "A LP", "5", 4), (5, "A LP", "5", 5), (5, "B LP", "9", 7)]
    lines = [
        make.index_line(number, DAYS[filing[0]])
        for number, filing in enumerate(filings)
    ]
    responses = [
        with_fetch_day(make.form4(n, make_document_with_price(price, name)), day)
        for n, (_, name, price, day) in enumerate(filings)
    ]
    # Add a document fetched before the page that links to it, and one later superseded by a preferred document.
    lines += [
        make.index_line(20, DAYS[4]),
        make.index_line(21, DAY, "8-K"),
        {"index_date": DAYS[6], "line": ""},
    ]
    responses += [
        with_fetch_day(make.index_page(20, EXTERNAL_URL), 5),
        with_fetch_day(
            make.response(EXTERNAL_URL, make_document_with_price("5", "B LP")), 4
        ),
    ]
    responses += [
        with_fetch_day(
            make_primary_doc_response(10, make_document_with_price("5", "B LP")), 5
        )
    ]

    replayed = replay_daily_runs(
        make_df(spark, "index_lines", lines), make_df(spark, "responses", responses)
    )
    assert values(replayed, *replayed.drop("issuer").columns) == [
        (DAYS[0], 2, DAYS[1], DAYS[2], 2, 3, "caught"),
        (DAYS[1], 1, DAYS[1], DAYS[1], 2, 0, "false_alarm"),
        (DAYS[2], 0, None, None, None, 2, "missed"),
        (DAYS[4], 2, DAYS[5], DAYS[7], 2, 2, "caught"),
        (DAYS[5], 1, DAYS[5], DAYS[5], 2, 0, "false_alarm"),
    ]
