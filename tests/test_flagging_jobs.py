"""Tests for CSV file and directory flagging jobs and the CLI."""

import gzip

import pytest
from pyspark import TaskContext

from lockstep.cli import main
from lockstep.operators.flagging import flag_fi, flag_us
from lockstep.plans.flagging import (
    FlagSummary,
    FlagPaths,
    flag_csv,
    flag_files,
    write_flagged,
)
from lockstep.schemas import FLAG_COLUMNS
from lockstep.sources import csv_folders
from lockstep.sources.csv_folders import read_trades_csv, stage_trades_csv
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table
from tests import builders as make
from tests.support import assert_same_rows, append_records, collect_records, values

FLAG_HEADER = ",".join(FLAG_COLUMNS)
US_HEADER = "buyer,issuer,trade_date,filing_date,price"
US_CSV = (
    f"{US_HEADER},transaction_code\na,NA,,2025-08-12,1.50,S\nb,NA,,2025-08-12,1.50,S\n"
)
FI_CSV = """Emittent,PDMR,Karaktär,Publiceringsdatum,Pris,Volym,Desk
Ek AB,Eva,Köp,12/08/2025,"7,5",25 000 000,"a, ""b"" "
Ek AB,Bo,Köp,2025-08-12,7.5,1,
Ek AB,Kim,Avyttring,12/08/2025,9,1,
"""


def run(command, **paths):
    return main([arg.format(**paths) for arg in command.split()])


def read_file_contents(spark, path):
    return [
        content for _, content in values(spark.read.parquet(path), "file_id", "content")
    ]


def test_us_flagging_preserves_file_layout_and_text(spark, tmp_path):
    header = f"coordinated,{US_HEADER},note,coordinated"
    records = 'x,b,NA,,2025-08-12,1.50,"p\nq",y\r\nx,a,NA,,2025-08-12,1.5\r\n'
    files = [f"{header}\r\n{records}", US_HEADER, None, "buyer\na,b"]
    append_records(
        tmp_path,
        "trade_files",
        [
            *(make.trade_file("us", file) for file in files),
            make.trade_file("fi", FI_CSV),
        ],
    )
    path = str(tmp_path / "trade_files.parquet")
    expected_csv = (
        f"coordinated,{US_HEADER},note,{FLAG_HEADER.removeprefix('coordinated,')}\n"
        'true,b,NA,,2025-08-12,1.50,"p\nq",2,0.0,0.0,issuer-filing-date\n'
        "true,a,NA,,2025-08-12,1.5,,2,0.0,0.0,issuer-filing-date\n"
    )
    for _ in range(2):
        flag_files(spark, "us", FlagPaths(path, in_place=True))
        assert read_file_contents(spark, path) == [
            expected_csv,
            f"{US_HEADER},{FLAG_HEADER}\n",
            *files[2:],
            FI_CSV,
        ]
    assert values(spark.read.parquet(f"{path}_unusable"), "file_id", "reason") == [
        (3, "no header"),
        (
            4,
            "missing columns: filing_date, issuer, price, trade_date; records longer than the header: 1",
        ),
    ]


def test_fi_flagging_normalizes_headers_and_numbers(spark, tmp_path):
    append_records(tmp_path, "trade_files", [make.trade_file("fi", FI_CSV)])
    assert (
        run(
            "flag-files --market fi --input {dir}/trade_files.parquet --output {dir}/out",
            dir=tmp_path,
        )
        == 0
    )
    assert read_file_contents(spark, str(tmp_path / "out")) == [
        f"issuer,buyer,nature,pub_date,price,volume,desk,{FLAG_HEADER}\n"
        'Ek AB,Eva,Köp,12/08/2025,7.5,25000000,"a, ""b"" ",true,2,0.0,0.0,issuer-date\n'
        "Ek AB,Bo,Köp,2025-08-12,7.5,1.0,,true,2,0.0,0.0,issuer-date\n"
    ]
    assert read_file_contents(spark, str(tmp_path / "trade_files.parquet")) == [FI_CSV]


@pytest.fixture
def csv_files(tmp_path):
    (tmp_path / "us.csv").write_text(US_CSV)
    (tmp_path / "fi.csv").write_text(FI_CSV)
    return {"us": tmp_path / "us.csv", "fi": tmp_path / "fi.csv", "dir": tmp_path}


def test_in_place_flagging_of_both_markets_recovers_from_interruption(
    spark, csv_files, stopped_at
):
    command = "flag --us-input {us} --fi-input {fi} --in-place"
    with stopped_at("/fi.csv$"):
        run(command, **csv_files)
    assert run(command, **csv_files) == 0
    assert (
        values(read_trades_csv(spark, str(csv_files["us"])), "issuer", "price")
        == [("NA", "1.50")] * 2
    )
    fi_df = read_trades_csv(spark, str(csv_files["fi"]))
    assert values(fi_df, "volume", "coordinated") == [
        ("1.0", "true"),
        ("25000000", "true"),
    ]


def test_flagging_with_direction_and_output_does_not_modify_input(
    spark, csv_files, caplog
):
    assert (
        run(
            "flag --us-input {us} --us-output {dir}/out --direction sell --abs-tol 0",
            **csv_files,
        )
        == 0
    )
    assert (
        values(read_trades_csv(spark, f"{csv_files['dir']}/out"), "coordinated_sell")
        == ["true"] * 2
    )
    assert "2 of 2 rows are coordinated" in caplog.text
    assert csv_files["us"].read_text() == US_CSV


@pytest.mark.parametrize(
    "target",
    ["", "--us-output {dir}/./us.csv", "--us-output {dir}", "--us-output x --in-place"],
)
def test_invalid_output_options_do_not_overwrite_input(spark, csv_files, target):
    assert run("flag --us-input {us} " + target, **csv_files) == 2
    assert csv_files["us"].read_text() == US_CSV


def test_us_flagging_failure_does_not_modify_fi_file(spark, csv_files):
    csv_files["us"].write_text("buyer\na\n")
    assert run("flag --us-input {us} --fi-input {fi} --in-place", **csv_files) == 2
    assert csv_files["fi"].read_text() == FI_CSV


@pytest.fixture
def data_dir(tmp_path):
    append_records(tmp_path, "index_lines", [make.index_line(1)])
    append_records(
        tmp_path,
        "responses",
        [make.form4(1, make.document(make.owner("Ek LP", "0"), make.transaction("S")))],
    )
    row = {
        "Publication date": "12/08/2025",
        "Issuer": "Ek AB",
        "PDMR": "Eva",
        "Nature": "Köp",
    }
    append_records(
        tmp_path, "register_pages", [make.page(1, make.html_table([row.values()], row))]
    )
    (tmp_path / "form.20250812.idx").write_bytes(
        gzip.compress(make.index_line(1)["line"].encode())
    )
    return tmp_path


@pytest.mark.parametrize(
    ("command", "written", "issuer"),
    [
        (
            "ingest-us --output {dir}/out --index-files {dir}/*.idx --codes s --no-ten-percent-only",
            "out",
            "Alder & Co",
        ),
        (
            "daily-us --output {dir}/out --as-of 2025-08-20 --codes S --true-values 0",
            "out/flagged",
            "Alder & Co",
        ),
        ("ingest-fi --output {dir}/out --issuer ^ek", "out", "Ek AB"),
        (
            "daily-fi --output {dir}/out --keep-history --direction sell",
            "out/flagged",
            "Ek AB",
        ),
        ("ingest --us-output {dir}/us --fi-output {dir}/fi --fi-days 1", "fi", "Ek AB"),
    ],
)
def test_ingest_commands(spark, data_dir, command, written, issuer):
    assert run(command + " --data {dir}", dir=data_dir) == 0
    assert values(read_trades_csv(spark, str(data_dir / written)), "issuer") == [issuer]


def test_backfill_and_query_commands(spark, data_dir):
    assert (
        run(
            "backfill-us --data {dir} --output {dir}/store --start 2025-08-12",
            dir=data_dir,
        )
        == 0
    )
    assert len(list((data_dir / "store" / "commits").glob("*.json"))) == 1
    assert (
        run("query index_filings --data {dir} --save {dir}/filings", dir=data_dir) == 0
    )
    assert values(spark.read.parquet(str(data_dir / "filings")), "company_name") == [
        "ALDER  MINING INC"
    ]


@pytest.mark.parametrize(
    ("command", "table", "commits", "rows"),
    [
        ("merge us-trades", "trades", 1, 2),
        ("merge us-flags --period day", "flagged", 1, 2),
        ("merge fi-register", "notices", 1, 1),
        ("stream us-flags --max-files 1 --abs-tol 1", "alerts", 2, 1),
        ("stream us-closed-days", "open", 2, 2),
        ("stream us-ingest --codes S --no-ten-percent-only", "trades", 1, 1),
        ("stream documents", "documents", 1, 1),
        ("stream fi-ingest --period year", "notices", 1, 1),
        ("stream fi-flags", "buys", 1, 1),
        ("stream fetch-health", "hours", 1, 1),
    ],
)
def test_merge_and_stream_commands(spark, data_dir, command, table, commits, rows):
    append_records(data_dir, "us_trades", [make.us_trade("a")])
    append_records(data_dir, "us_trades", [make.us_trade("b", price="11", row_id=2)])
    append_records(data_dir, "fi_trades", [make.fi_trade()])
    assert run(command + " --data {dir} --output {dir}/store", dir=data_dir) == 0
    store = TableStore(spark, str(data_dir / "store"))
    assert (store.version, store.read(table).count()) == (commits, rows)


def test_task_retries_do_not_change_rows_or_counts(spark, odd_tables, tmp_path):
    def fail_each_task_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("an executor loss, made up for the test")

    trades_df = read_table(spark, odd_tables, "us_trades").repartition(3, "row_id")
    flaky_df = trades_df.mapInArrow(fail_each_task_once, trades_df.schema)
    baseline_path = str(tmp_path / "calm")
    retry_path = str(tmp_path / "troubled")
    assert write_flagged(flag_us(flaky_df), retry_path) == write_flagged(
        flag_us(trades_df), baseline_path
    )
    assert_same_rows(
        collect_records(read_trades_csv(spark, retry_path)),
        collect_records(read_trades_csv(spark, baseline_path)),
    )


def test_single_csv_file_is_parsed_once_and_flagged_in_parallel(
    spark, tmp_path, stored_steps, capsys, settings
):
    records = "".join(
        f"party {i},issuer {i // 2},,2025-08-12,1.50\n" for i in range(40_000)
    )
    (tmp_path / "us.csv").write_text(f"{US_HEADER}\n{records}")
    with settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k"}):
        summary = flag_csv(
            spark, "us", FlagPaths(str(tmp_path / "us.csv"), str(tmp_path / "out"))
        )
    assert (summary.rows_written, summary.coordinated_rows) == (40_000, 40_000)
    assert len(list((tmp_path / "out").glob("*.csv"))) > 1
    for step_df in stored_steps:
        step_df.explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1


@pytest.fixture
def register_folder(tmp_path, settings):
    """Yield a directory of two identical CSV files, one per task, so every record is duplicated.

    Some records are missing the issuer, the party, or most or all fields.
    """
    incomplete_records = ",Eva,Köp,2025-08-12,7.5,1,\n,Bo,Köp,2025-08-12,7.5,1,\nEk AB,,Köp,2025-08-12,,,\n,,Köp\n,,,,,,\n"
    folder = tmp_path / "fi"
    folder.mkdir()
    for name in ("a.csv", "b.csv"):
        (folder / name).write_text(FI_CSV + incomplete_records)
    with settings({"spark.sql.files.minPartitionNum": "2"}):
        yield folder


def test_evenly_sized_register_files_are_deduplicated_without_staging(
    spark, register_folder, stored_steps, plan_of, tmp_path
):
    path = str(register_folder)
    baseline_path = str(tmp_path / "from_copy")
    expected = write_flagged(flag_fi(stage_trades_csv(spark, path)), baseline_path)
    stored_steps.clear()
    assert (
        flag_csv(spark, "fi", FlagPaths(path, in_place=True))
        == expected
        == FlagSummary(6, 3)
    )
    assert_same_rows(
        *(
            collect_records(read_trades_csv(spark, folder))
            for folder in (path, baseline_path)
        )
    )
    (csv_scan_plan,) = (
        plan for plan in map(plan_of, stored_steps) if "FileScan csv" in plan
    )
    assert "WindowGroupLimit" in csv_scan_plan


def test_register_record_with_extra_fields_raises_even_if_not_a_buy(
    spark, register_folder, tmp_path
):
    for file in register_folder.iterdir():
        file.write_text(FI_CSV + "Ek AB,Kim,Avyttring,12/08/2025,9,1,,surplus\n")
    with pytest.raises(Exception, match="more fields than the header"):
        flag_csv(spark, "fi", FlagPaths(str(register_folder), str(tmp_path / "out")))


@pytest.mark.parametrize(
    ("name", "value"), [("minPartitionNum", "8"), ("maxPartitionBytes", "16")]
)
def test_few_or_large_files_are_staged_despite_read_once(
    spark, register_folder, settings, plan_of, monkeypatch, name, value
):
    # Scale down the row group size so that each small test file spans many row groups.
    monkeypatch.setattr(csv_folders, "_ROW_GROUP_BYTES", 4)
    assert "FileScan csv" in plan_of(
        stage_trades_csv(spark, str(register_folder), read_once=True)
    )
    with settings({f"spark.sql.files.{name}": value}):
        assert "FileScan parquet" in plan_of(
            stage_trades_csv(spark, str(register_folder), read_once=True)
        )


def test_compressed_files_are_staged_despite_read_once(spark, register_folder, plan_of):
    (register_folder / "c.csv.gz").write_bytes(gzip.compress(FI_CSV.encode()))
    assert "FileScan parquet" in plan_of(
        stage_trades_csv(spark, str(register_folder), read_once=True)
    )
