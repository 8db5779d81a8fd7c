"""Tests for CSV folders, published folders and the table store, including interrupted writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lockstep.operators.frames import union_batches
from lockstep.sources.csv_folders import read_trades_csv, write_trades_csv
from lockstep.sources.store import TableStore
from lockstep.sources.tables import read_table, stream_table
from lockstep.sources.workspace import make_staging_path, get_checkpoint_folder
from tests.builders import index_line
from tests.support import assert_same_rows, make_df, collect_records, values

CELLS = st.none() | st.text('aö #,"\\\0\t\r\n\xa0')


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.fixed_dictionaries({"a": CELLS, "b.c": CELLS}), min_size=40))
@example(
    [
        {"a": text, "b.c": text}
        for text in (
            "NA",
            "1.50",
            "",
            " ",
            '""',
            '"',
            "#x",
            "x\\",
            "a\r\nb",
            "\r",
            None,
        )
    ]
)
def test_csv_round_trip_preserves_strings(spark, records):
    table = pa.Table.from_pylist(
        records, pa.schema({"a": pa.string(), "b.c": pa.string()})
    )
    df = spark.createDataFrame(table).selectExpr("*", "'end' AS last")
    path = make_staging_path(spark, "csv")
    assert write_trades_csv(df, path) == {"rows_written": len(records)}
    assert_same_rows(collect_records(read_trades_csv(spark, path)), collect_records(df))


def test_writes_header_for_empty_dataframe(spark, tmp_path):
    write_trades_csv(spark.sql("SELECT 1 AS a, 2 AS b").limit(0), str(tmp_path / "out"))
    assert [file.read_text() for file in (tmp_path / "out").glob("*.csv")] == ["a,b\n"]


def test_reads_single_file_with_bom_crlf_and_missing_field(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        '\N{BYTE ORDER MARK}a,b\r\n1,"x,y"\r\n\r\n2\r\n'.encode()
    )
    assert values(read_trades_csv(spark, str(tmp_path / "in.csv")), "a", "b") == [
        ("1", "x,y"),
        ("2", None),
    ]


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [(["a,b\n1,2\n1,2,3\n"], "more fields"), (["a,b\n1,2\n", "b,a\n2,1\n"], "header")],
)
def test_rejects_extra_fields_and_mismatched_headers(
    spark, tmp_path, contents, complaint
):
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_trades_csv(spark, str(tmp_path)).collect()


def test_blank_and_duplicate_headers_get_unique_names(spark, tmp_path):
    (tmp_path / "in.csv").write_text(",price,PRICE\n0,1,2\n")
    assert collect_records(read_trades_csv(spark, str(tmp_path))) == [
        {"unnamed": "0", "price": "1", "PRICE (2)": "2"}
    ]


def test_table_readers_return_only_declared_columns(spark, tmp_path):
    make_df(spark, "index_lines", [index_line(1)]).write.parquet(
        str(tmp_path / "index_lines.parquet" / "batch=1")
    )
    for reader in (read_table, stream_table):
        assert reader(spark, str(tmp_path), "index_lines").columns == [
            "index_date",
            "line",
        ]


def test_union_batches_aligns_columns_by_name(spark):
    df = union_batches(
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 3 AS b"),
        spark.sql("SELECT 3 AS b"),
    )
    assert values(df, "a", "b") == [(None, 3), (None, 3), (1, 2)]


@pytest.mark.parametrize(
    ("stop", "survivor"),
    [(r"\.ready$", "old"), (r"\.replaced-", "OLD"), ("/out$", "OLD")],
)
def test_interrupted_overwrite_leaves_old_or_new_folder_intact(
    spark, tmp_path, stopped_at, stop, survivor
):
    path = str(tmp_path / "out")
    write_trades_csv(spark.sql("SELECT 'old' AS text"), path)
    with stopped_at(stop):
        write_trades_csv(
            read_trades_csv(spark, path).selectExpr("upper(text) AS text"), path
        )
    assert values(read_trades_csv(spark, path), "text") == [survivor]
    assert "text\nold\n" in [file.read_text() for file in tmp_path.rglob("*.csv")]


def test_store_exposes_only_committed_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("numbers", spark.range(6), "string(id % 3)")
    store.commit()
    store.replace("numbers", spark.range(10, 11), "string(id % 3)", ["1", "2"])
    store.notes["step"] = 2
    old_snapshot = TableStore(spark, str(tmp_path))
    assert (values(old_snapshot.read("numbers"), "id"), old_snapshot.notes) == (
        [0, 1, 2, 3, 4, 5],
        {},
    )

    store.commit()
    new_snapshot = TableStore(spark, str(tmp_path))
    assert (values(new_snapshot.read("numbers"), "id"), new_snapshot.notes) == (
        [0, 3, 10],
        {"step": 2},
    )
    assert values(new_snapshot.read("numbers", ["1", "7"]), "id") == [10]
    assert sorted(Path(folder).name for folder in new_snapshot.unused_folders()) == [
        "part=1",
        "part=2",
    ]
    with pytest.raises(FileExistsError):
        old_snapshot.commit()


def test_store_rejects_changes_to_pinned_settings(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.pin(period="month")
    store.commit()
    with pytest.raises(ValueError, match="period='month'"):
        TableStore(spark, str(tmp_path)).pin(period="day")


def test_staging_path_uses_configured_checkpoint_dir(spark):
    assert make_staging_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(fake_spark)
