"""Compare every query that has an exact result against its SQL or brute-force reference."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from lockstep.operators.skew import MAX_GROUP_ROWS
from lockstep.queries.catalog import QUERIES
from tests.brute_force import REFERENCE_CLASS_BY_QUERY, compute_expected_rows
from tests.support import SQL, assert_same_rows, collect_records

QUERY_DOCS = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
    encoding="utf-8"
)
EXACT_QUERIES = [
    name for name in QUERIES if name in SQL or name in REFERENCE_CLASS_BY_QUERY
]
# One query for each way that group size affects the query plan.
SIZE_DEPENDENT_QUERIES = [
    "us_flag_directional",
    "fi_flag_buys",
    "us_group_stats",
    "us_issuer_flows",
    "us_tolerance_sweep",
    "us_tight_subgroups",
    "us_rolling_clusters",
    "us_flag_history",
    "us_price_outliers",
    "us_repeated_trades",
    "us_top_issuers",
    "us_buy_exits",
    "markets_alert_feed",
    "note_price_audit",
]


class Result(NamedTuple):
    columns: str
    rows: list[dict]


@pytest.fixture(scope="class")
def results(request, spark, settings):
    """Yield futures for the class's selected queries, run concurrently because small queries leave most cores idle."""
    data_dir = request.getfixturevalue(request.cls.tables)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name):
        df = QUERIES[name](spark, data_dir)
        return Result(
            ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes),
            collect_records(df),
        )

    with settings(request.cls.session_settings), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)
        }


class TestSampleTables:
    tables = "sample_tables"
    session_settings = {}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_reference(self, name, results, sample_tables):
        assert_same_rows(
            results[name].result().rows, compute_expected_rows(name, sample_tables)
        )


class TestOddTablesInAnotherTimeZone:
    tables = "odd_tables"
    session_settings = {"spark.sql.session.timeZone": "Asia/Kolkata"}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_reference(self, name, results, odd_tables):
        expected_rows = compute_expected_rows(name, odd_tables)
        assert expected_rows, "the odd tables should give every query some rows"
        assert_same_rows(results[name].result().rows, expected_rows)


class TestOversizedGroupsWithoutBroadcasts:
    tables = "odd_tables"
    session_settings = {
        MAX_GROUP_ROWS: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    @pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
    def test_matches_reference(self, name, results, odd_tables):
        assert_same_rows(
            results[name].result().rows, compute_expected_rows(name, odd_tables)
        )


class TestEmptyTables:
    tables = "empty_tables"
    session_settings = {}
    fixed_rows = {
        "us_tolerance_sweep": 48,
        "flag_both_markets": 2,
        "ingest_both_markets": 2,
        "us_ingest_funnel": 1,
        "markets_flag_rollup": 1,
    }

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_only_fixed_rows(self, name, results):
        assert len(results[name].result().rows) == self.fixed_rows.get(name, 0)

    @pytest.mark.parametrize("name", QUERIES)
    def test_schema_matches_docs(self, name, results):
        assert (
            results[name].result().columns
            == re.search(rf"(?s)### {name}\n.*?Returns `(.*?)`", QUERY_DOCS)[1]
        )
