"""Tests for ingest job options, outputs and restart behavior."""

import gzip
from datetime import date, timedelta

import pytest

from lockstep.cli import main
from lockstep.operators import filing_documents
from lockstep.operators.filing_documents import resolve_documents
from lockstep.operators.filing_index import index_entries
from lockstep.operators.recency import latest_index_days
from lockstep.operators.register_pages import extract_register_rows
from lockstep.operators.us_trades import ParsedFilings
from lockstep.options import FilingOptions, RegisterOptions
from lockstep.plans.daily import filings_to_flags, ingest_markets
from lockstep.plans.fi_ingest import ingest_fi, read_register_csv
from lockstep.plans.us_ingest import (
    IngestCounts,
    backfill_us,
    ingest_us,
    load_index_archive,
)
from lockstep.schemas import FI_CSV_HEADERS, US_TRADE_COLUMNS
from lockstep.sources.csv_folders import read_trades_csv
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table
from tests import builders as make
from tests.builders import DAY
from tests.support import LANDED_AT, make_df, append_records, values

DAYS = [DAY - timedelta(days=days_ago) for days_ago in (2, 1, 0)]
JOINT_FILING = make.document(
    make.owner("North Fund LP")
    + make.owner("Jane Q. Doe")
    + make.owner("South Holdings", "1"),
    make.transaction("P", price="", day="", cites=["F9", "F1"])
    + make.transaction("S", "11.00"),
    notes=[("F1", "Bought at prices from $10.00 to $10.50.")],
)
# Intentionally truncated to produce malformed XML.
TRUNCATED_DOCUMENT = make.document()[:80]


@pytest.fixture
def lines(spark):
    return make_df(
        spark,
        "index_lines",
        [make.index_line(number, day) for number, day in enumerate(DAYS)],
    )


@pytest.fixture
def responses(spark):
    return make_df(
        spark,
        "responses",
        [make.form4(0), make.form4(1, TRUNCATED_DOCUMENT), make.form4(2, JOINT_FILING)],
    )


@pytest.fixture
def pages(spark):
    rows_by_page = {
        1: [("11/08/2025", "Ek Stål AB", "Eva"), ("12/08/2025", "Björk AB", "Bo")],
        2: [("11/08/2025", "Björk AB", "Kim"), ("08/08/2025", "Gammal AB", "Ida")],
        3: [],
        4: [("13/08/2025", "Bortom AB", "Per")],
    }
    return make_df(
        spark,
        "register_pages",
        [
            make.page(number, make.html_table(rows))
            for number, rows in rows_by_page.items()
        ],
    )


def read_csv_lines(folder):
    return [
        line
        for file in sorted(folder.glob("*.csv"))
        for line in file.read_text().splitlines()
    ]


def test_latest_index_days_respects_lookback_window(spark):
    days = [date(2025, 7, 29), date(2025, 8, 8), date(2025, 8, 11), DAY]
    lines_df = make_df(
        spark, "index_lines", [make.index_line(1, day, form="424B2") for day in days]
    )
    assert values(latest_index_days(lines_df, 2), "index_date") == days[2:]
    assert values(latest_index_days(lines_df, 4), "index_date") == days[1:]
    assert (
        values(latest_index_days(lines_df, 4, as_of=days[2]), "index_date") == days[:3]
    )
    assert values(
        latest_index_days(lines_df, 4, as_of=date(2025, 8, 25)), "index_date"
    ) == [DAY]


def test_documents_are_resolved_in_priority_order(spark):
    def make_response(filing_number, file_name, body=make.document(), **kwargs):
        return make.response(
            f"{make.filing_folder_url(filing_number)}/{file_name}", body, **kwargs
        )

    responses = [
        make_response(1, "form4.xml", "<other/>"),
        make_response(1, "primary_doc.xml"),
    ]
    responses += [
        make_response(2, "form4.xml", content_type="text/html"),
        make_response(2, "primary_doc.xml"),
    ]
    responses += [
        make_response(3, "form4.xml", status=404),
        make.index_page(3, "a.xml", "c.xml", "b.xml"),
    ]
    responses += [
        make_response(3, "a.xml", "<other/>"),
        make_response(3, "b.xml"),
        make_response(3, "c.xml"),
        make_response(5, "form4.xml"),
    ]
    entries_df = index_entries(
        make_df(spark, "index_lines", map(make.index_line, [1, 2, 3, 3, 4]))
    )
    resolved_df = resolve_documents(entries_df, make_df(spark, "responses", responses))
    assert values(
        resolved_df,
        "right(accession_url, 1)",
        "substring_index(xml_url, '/', -1)",
        "listings",
    ) == [
        ("1", "form4.xml", 1),
        ("2", "primary_doc.xml", 1),
        ("3", "c.xml", 2),
    ]


def test_unrelated_responses_are_not_checkpointed_and_date_filter_is_pushed_down(
    spark, tmp_path, calls_of, capsys, settings
):
    related = [
        make.form4(1),
        make.index_page(2, "a.xml"),
        make.response(f"{make.filing_folder_url(2)}/a.xml", make.document()),
    ]
    unrelated = [make.form4(7), make.index_page(7, "form4.xml")]
    append_records(
        tmp_path,
        "responses",
        related
        + unrelated
        + [make.form4(8) | {"fetched_at": LANDED_AT - timedelta(days=90)}],
    )
    entries_df = index_entries(
        make_df(spark, "index_lines", [make.index_line(1), make.index_line(2)])
    )

    checkpoint_inputs = calls_of(filing_documents, "checkpointed")
    with settings({"spark.sql.maxMetadataStringLength": "10000"}):
        resolved_df = resolve_documents(
            entries_df, read_table(spark, str(tmp_path), "responses")
        )
        checkpoint_inputs[0].explain()
    assert values(resolved_df, "xml_url") == [related[0]["url"], related[2]["url"]]
    assert [values(df, "url") for df in checkpoint_inputs] == [
        [related[0]["url"], related[1]["url"]]
    ]
    assert "GreaterThanOrEqual(fetched_at,2025-08-12" in capsys.readouterr().out


def test_us_ingest_writes_trades_reports_counts_and_quarantines_malformed_xml(
    spark, lines, responses, tmp_path
):
    report = ingest_us(lines, responses, str(tmp_path / "us"), days=2)
    assert report == {
        "2025-08-11": IngestCounts(0, 0),
        "2025-08-12": IngestCounts(6, 1),
        "total": IngestCounts(6, 1),
    }
    trade = f"North Fund LP,Alder & Co,ALDR,2025-08-08,2025-08-12,10.25,10.0,10.5,500.0,P,{make.filing_folder_url(2)}"
    assert set(read_csv_lines(tmp_path / "us")) == {
        ",".join(US_TRADE_COLUMNS),
        f"{trade},{make.filing_folder_url(2)}/form4.xml",
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "us_quarantine"))
    assert values(quarantined_df, "xml_url", "body") == [
        (f"{make.filing_folder_url(1)}/form4.xml", TRUNCATED_DOCUMENT)
    ]

    assert ingest_us(
        lines, responses, str(tmp_path / "us"), as_of=date(2020, 1, 1)
    ) == {"total": IngestCounts(0, 0)}
    assert read_csv_lines(tmp_path / "us") == [",".join(US_TRADE_COLUMNS)]


def test_us_filters_are_configurable(spark):
    lines_df = make_df(
        spark,
        "index_lines",
        [make.index_line(1), make.index_line(2), make.index_line(3, cik=100004)],
    )
    otc_filing = make.document(make.owner("Small Holder Inc", "false"), ticker="AB.C")
    responses_df = make_df(
        spark,
        "responses",
        [
            make.form4(1, JOINT_FILING),
            make.form4(2, otc_filing),
            make.form4(3, cik=100004),
        ],
    )

    def get_buyers(**options):
        return values(
            ParsedFilings.of(lines_df, responses_df, FilingOptions(**options)).trades(),
            "buyer",
        )

    assert get_buyers(codes=" s, ,x", true_values=("true", "1")) == [
        "North Fund LP",
        "South Holdings",
    ]
    buyers = get_buyers(ten_percent_only=False, keep_otc=True, min_cik_digits=6)
    assert buyers == [
        "North Fund LP",
        "North Fund LP",
        "Small Holder Inc",
        "South Holdings",
    ]


def test_backfill_resumes_missing_days_without_duplicates(
    spark, lines, responses, tmp_path, stopped_at
):
    path = str(tmp_path)
    with stopped_at("2.json$"):
        backfill_us(lines, responses, path, DAYS[0], DAY, days_per_commit=2)
    assert TableStore(spark, path).partitions("trades") == ["2025-08-10", "2025-08-11"]
    assert values(backfill_us(lines, responses, path, DAYS[0], DAY), "index_date") == [
        DAYS[0],
        DAY,
    ]
    assert values(
        backfill_us(lines, responses.limit(0), path, DAYS[0], DAY), "index_date"
    ) == [DAYS[0], DAY]

    later_responses_df = responses.filter(
        f"url NOT LIKE '{make.filing_folder_url(0)}%'"
    )
    assert values(
        backfill_us(lines, later_responses_df, path, DAYS[0], DAYS[1], redo=True),
        "index_date",
    ) == [DAY]
    assert values(TableStore(spark, path).read("quarantine"), "body") == [
        TRUNCATED_DOCUMENT
    ]


def test_backfill_completes_day_after_repaired_or_late_files_arrive(spark, tmp_path):
    def write_index_file(filing_number, file_name, truncate_bytes=0):
        compressed = gzip.compress(make.index_line(filing_number)["line"].encode())
        (tmp_path / f"index{filing_number}").mkdir(exist_ok=True)
        (tmp_path / f"index{filing_number}" / file_name).write_bytes(
            compressed[: len(compressed) - truncate_bytes]
        )

    def run_backfill():
        command = f"backfill-us --data {tmp_path} --output {tmp_path}/store --start {DAY} --index-files"
        assert main([*command.split(), f"{tmp_path}/index?"]) == 0
        return values(
            TableStore(spark, f"{tmp_path}/store").read("trades"),
            "right(accession_url, 1)",
        )

    append_records(tmp_path, "responses", [make.form4(1), make.form4(2)])
    write_index_file(1, "form.20250812.idx.gz")
    write_index_file(2, "form.20250812.idx.gz", truncate_bytes=4)
    write_index_file(3, "tuesday.idx.gz")
    assert run_backfill() == ["1"]
    assert values(
        spark.read.parquet(f"{tmp_path}/store_index_quarantine"), "reason"
    ) == ["damaged", "undated"]

    write_index_file(2, "form.20250812.idx.gz")
    write_index_file(3, "form.20250812.idx.gz")
    assert run_backfill() == ["1", "2"]
    append_records(tmp_path, "responses", [make.form4(3)])
    assert run_backfill() == run_backfill() == ["1", "2", "3"]
    assert TableStore(spark, f"{tmp_path}/store").version == 3


def test_restart_after_ingest_runs_only_flagging(
    spark, lines, responses, tmp_path, stopped_at
):
    with stopped_at("flagged"):
        filings_to_flags(lines, responses, str(tmp_path))
    filings_to_flags(lines, responses.limit(0), str(tmp_path))
    assert values(
        read_trades_csv(spark, str(tmp_path / "flagged")), "price", "coordinated"
    ) == [("10.25", "false")]
    with pytest.raises(ValueError, match="other settings"):
        filings_to_flags(lines, responses, str(tmp_path), days=2)


def test_us_ingest_failure_skips_fi_ingest(
    lines, responses, pages, tmp_path, stopped_at
):
    with stopped_at("us_quarantine"):
        ingest_markets(
            lines, responses, pages, str(tmp_path / "us"), str(tmp_path / "swedish")
        )
    assert not list(tmp_path.glob("*swedish*"))


def test_index_archive_is_partitioned_and_corrupt_files_are_quarantined(
    spark, tmp_path
):
    compressed = gzip.compress(("\n" + make.index_line(1)["line"]).encode())
    files = [
        {"file_name": "form.20250812.idx", "content": content}
        for content in (compressed, compressed[:-4])
    ]
    filings_df = load_index_archive(make_df(spark, "index_files", files), str(tmp_path))
    assert values(filings_df, "file_id", "line_no") == [(1, 2)]
    assert (tmp_path / "filings" / "index_date=2025-08-12").is_dir()
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "file_id", "content"
    ) == [(2, compressed[:-4])]


def test_register_ingest_writes_latest_days_newest_first(spark, pages, tmp_path):
    assert (
        ingest_fi(
            pages,
            str(tmp_path / "fi"),
            RegisterOptions(days=2),
            stops=str(tmp_path / "stops"),
        )
        == 3
    )
    header, *records = [line.split(",") for line in read_csv_lines(tmp_path / "fi")]
    assert header == ["crawl_id", "page", "row_no", *FI_CSV_HEADERS.values()]
    assert [record[header.index("PDMR")] for record in records] == ["Bo", "Eva", "Kim"]
    assert values(
        spark.read.parquet(str(tmp_path / "stops")), "stopped_at_page", "pages_read"
    ) == [(3, 2)]


@pytest.mark.parametrize(
    ("options", "buyers"),
    [
        (RegisterOptions(days=2, issuer="STÅL|gammal"), ["Eva"]),
        (RegisterOptions(days=9, max_pages=1), ["Bo", "Eva"]),
        (RegisterOptions(start_page=3), []),
        (RegisterOptions(start_page=4), ["Per"]),
    ],
)
def test_register_options(spark, pages, tmp_path, options, buyers):
    ingest_fi(pages, str(tmp_path / "fi"), options)
    assert values(read_register_csv(spark, str(tmp_path / "fi")), "buyer") == buyers


def test_invalid_issuer_pattern_raises_before_writing(pages, tmp_path):
    with pytest.raises(ValueError, match="Invalid issuer pattern"):
        ingest_fi(pages, str(tmp_path / "fi"), RegisterOptions(issuer="ab ("))
    assert not list(tmp_path.iterdir())


def test_thousands_separators_are_removed_only_from_numeric_cells(spark):
    table = make.html_table(
        [("1/8/2025", "1,000", "12,5 SEK")], ["Publication date", "Volume", "Price"]
    )
    pages_df = make_df(spark, "register_pages", [make.page(1, table)])
    assert values(extract_register_rows(pages_df), "volume", "price") == [
        ("1000", "12,5 SEK")
    ]
    assert values(extract_register_rows(pages_df, thousands=""), "volume") == ["1,000"]
