"""Tests that parsing CSV files in splits matches parsing them sequentially."""

import csv
import io
from random import Random

import pytest

from lockstep.plans.flagging import FlagPaths, flag_csv
from lockstep.sources.csv_folders import (
    read_trades_csv,
    stage_trades_csv,
    write_trades_csv,
)
from lockstep.sources.csv_splits import read_csv_records
from lockstep.sources.tables import read_table
from tests.support import assert_same_rows, collect_records


@pytest.fixture
def splits_of(settings):
    """Return a context manager factory that sets the maximum split size in bytes and simulates 100 cores."""
    parallelism_conf = {"spark.sql.files.minPartitionNum": "100"}
    return lambda size: settings(
        parallelism_conf | {"spark.sql.files.maxPartitionBytes": str(size)}
    )


def parsed(text):
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def test_record_boundaries_match_sequential_reader_on_random_input(
    spark, tmp_path, settings
):
    rng, expected = Random(0), []
    for file_index in range(12):
        text = "".join(rng.choices('",\nö', [file_index + 1, 4, 4, 8], k=400)) + "end"
        (tmp_path / f"{file_index}.csv").write_text(text)
        expected += [
            (row_index == 0, fields) for row_index, fields in enumerate(parsed(text))
        ]
    with settings(
        {
            "spark.sql.files.openCostInBytes": "40",
            "spark.sql.files.minPartitionNum": "150",
        }
    ):
        records = read_csv_records(spark, str(tmp_path))
    assert sorted(
        (row["is_header"], *parsed(row["record"])) for row in collect_records(records)
    ) == sorted(expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read(
    spark, tmp_path, splits_of, stored_steps, line_end
):
    # The long field spans several splits, and its lines look like records.
    long_field = '"' + "7,not,a record\n" * 900 + '"'
    edge_cases = [
        '1,"a ""b""\n\nc",',
        '2,5" disk,""',
        "",
        "3",
        f"4,{long_field},x\\",
        '5,"\n","\n"',
        "#6, ö ,NA",
        " ",
        ",,",
    ]
    lines = [
        '\N{BYTE ORDER MARK},"b.c\nd",price',
        *edge_cases,
        *(f'{i},"one\ntwo",3' for i in range(600)),
    ]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).replace("\n", line_end).encode())
    with splits_of(4000):
        df = stage_trades_csv(spark, str(tmp_path))
    assert stored_steps[1].filter("starts_quoted AND first_close IS NULL").count() > 1
    assert_same_rows(
        collect_records(df), collect_records(read_trades_csv(spark, str(tmp_path)))
    )


def test_files_are_not_split_when_parallelism_is_sufficient(
    spark, tmp_path, splits_of, stored_steps
):
    for file_index in range(12):
        (tmp_path / f"{file_index}.csv").write_text("a,b\n" + "1,2\n" * 2000)
    with splits_of(4000):
        df = stage_trades_csv(spark, str(tmp_path))
    assert (len(stored_steps), df.count()) == (1, 24_000)


def test_split_read_preserves_typed_columns(spark, tmp_path, splits_of, stored_steps):
    columns = (
        "id",
        "id / 8 AS price",
        "date_from_unix_date(int(id)) AS day",
        r"get(array('', 'a\r\nb'), id % 3) AS c",
    )
    df = spark.range(0, 600, 1, 2).selectExpr(*columns)
    path = str(tmp_path / "out")
    write_trades_csv(df, path)
    with splits_of(4000):
        actual = stage_trades_csv(spark, path, df.schema)
    assert "starts_quoted" in stored_steps[1].columns
    assert_same_rows(collect_records(actual), collect_records(df))


@pytest.mark.parametrize(
    ("other", "complaint"),
    [("a,b\n1,2,3\n", "more fields"), ("b,a\n2,1\n", "another header")],
)
def test_split_read_rejects_extra_fields_and_mismatched_headers(
    spark, tmp_path, splits_of, other, complaint
):
    (tmp_path / "large.csv").write_text("a,b\n" + "1,2\n" * 2000)
    (tmp_path / "other.csv").write_text(other)
    with splits_of(4000), pytest.raises(Exception, match=complaint):
        stage_trades_csv(spark, str(tmp_path))


def test_register_flags_match_for_split_and_unsplit_reads(
    spark, sample_tables, tmp_path, splits_of
):
    source_path, unsplit_path, split_path = (
        str(tmp_path / name) for name in ("source", "whole", "split")
    )
    write_trades_csv(
        read_table(spark, sample_tables, "fi_trades").coalesce(1), source_path
    )
    summary = flag_csv(
        spark, "fi", FlagPaths(source_path, unsplit_path), direction="both"
    )
    with splits_of(next((tmp_path / "source").glob("*.csv")).stat().st_size // 6):
        assert (
            flag_csv(spark, "fi", FlagPaths(source_path, split_path), direction="both")
            == summary
        )
    assert_same_rows(
        collect_records(read_trades_csv(spark, split_path)),
        collect_records(read_trades_csv(spark, unsplit_path)),
    )
