"""Tests for joins that avoid shuffling unmatched rows."""

import pytest

from lockstep.operators import sparse_join
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import staged
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize(
    ("join", "how"),
    [(sparse_join.matching_rows, "semi"), (sparse_join.sparse_lookup, "left")],
)
@pytest.mark.parametrize(("limit", "most_joined"), [("16", 4000), ("512", 800)])
def test_sparse_join_matches_lookup_for_any_bitmap_size(
    spark, settings, calls_of, join, how, limit, most_joined
):
    df = spark.range(4000).selectExpr("id", "nullif(string(id DIV 2), '7') AS key")
    lookup_df = staged(
        spark.range(0, 2000, 20).selectExpr("string(id) AS key", "-id AS value")
    )
    lookup_calls = calls_of(sparse_join, "lookup")
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        actual_df = join(df, lookup_df, ["key"])
        expected_df = lookup(df, lookup_df, ["key"], how)
        assert actual_df.columns == expected_df.columns
        assert_same_rows(collect_records(actual_df), collect_records(expected_df))
        assert 200 <= lookup_calls[0].count() <= most_joined
