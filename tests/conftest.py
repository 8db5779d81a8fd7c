"""Shared pytest fixtures for the Spark session and test tables."""

import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from lockstep.operators.skew import MAX_GROUP_ROWS
from lockstep.schemas import TABLE_SCHEMAS
from lockstep.session import session_builder
from lockstep.sources.folders import FileSystem
from tests.odd_tables import write_edge_case_tables
from tests.support import append_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        # On tiny tables the optimising JIT compiler costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.driver.memory", "3g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

    return override_conf


@pytest.fixture(params=["ordinary", "oversized"])
def group_size(request, settings):
    """Run a test twice: with default settings, and with skew handling forced for all but the smallest groups."""
    skew_conf = {MAX_GROUP_ROWS: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    skew_conf["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    with settings(skew_conf if request.param == "oversized" else {}):
        yield request.param


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a module's function and returns a list recording each call's first argument."""

    def spy_on(module, name):
        first_args, original = [], getattr(module, name)

        def spy(first_arg, *args):
            first_args.append(first_arg)
            return original(first_arg, *args)

        monkeypatch.setattr(module, name, spy)
        return first_args

    return spy_on


@pytest.fixture
def plan_of(capsys, settings):
    def get_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Record the DataFrames that are checkpointed or written as Parquet during the test, in order."""
    materialized_dfs = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def write_spy(writer, path):
        materialized_dfs.append(writer._df)
        original_write(writer, path)

    def checkpoint_spy(df):
        materialized_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return materialized_dfs


@pytest.fixture(scope="session")
def test_data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(test_data_dir):
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def larger_tables(test_data_dir):
    return f"{test_data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        append_records(tables_dir, table_name, [])
    return str(tables_dir)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that injects and expects a failure just before a rename to a matching path."""

    @contextmanager
    def fail_before_rename(pattern):
        original_rename = FileSystem.rename

        def rename_or_fail(fs, source, target):
            if re.search(pattern, target):
                raise InterruptedError("stopped by the test")
            original_rename(fs, source, target)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystem, "rename", rename_or_fail)
            yield

    return fail_before_rename
