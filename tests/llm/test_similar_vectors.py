"""Test the embedding range join against the full pairwise cosine similarity matrix."""

import numpy as np
import pytest

from lockstep.llm import similar_vectors, sql
from lockstep.llm.queries import near_duplicate_embeddings
from lockstep.llm.similar_vectors import similar_vector_groups
from tests.llm import brute_force
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, collect_records, run_sql, values

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("dimensions", [4, 32])
def test_finds_all_links_across_cells_rings_and_blocks(spark, dimensions, calls_of):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(3, dimensions))
    std_devs = np.repeat([0.01, 0.15, 0.3], 60)[:, None]
    clusters = np.repeat(centroids, 60, axis=0) + std_devs * rng.normal(
        size=(180, dimensions)
    )
    embeddings = np.concatenate(
        [
            clusters,
            clusters[::9],
            1e150 * clusters[:3],
            rng.normal(size=(200, dimensions)),
        ]
    )
    labels = rng.choice(2, len(embeddings), p=[0.8, 0.2])
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(embeddings), dtype=bool)
    )
    component_ids = brute_force.find_connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )

    rows = [
        (i, vector.tolist(), int(label))
        for i, (vector, label) in enumerate(zip(embeddings, labels))
    ]
    tail = rows[0][1][1:]
    invalid_vectors = [
        None,
        [],
        [0.0] * dimensions,
        [None, *tail],
        [float("nan"), *tail],
        [float("inf"), *tail],
    ] * 2 + [tail]
    edge_case_rows = [(1000 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    edge_case_rows += [(2000, rows[0][1], None), (2001, rows[0][1], None)]

    cell_assignments = calls_of(similar_vectors, "_core_links")
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, SCHEMA), "node cell copies kept"
    )
    actual = values(
        similar_vector_groups(vectors_df, block_rows=16),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    )
    expected = [
        (i, n_links, component_ids[i], component_ids[i] == i)
        for i, n_links in enumerate(adjacency.sum(1))
    ]
    assert actual == expected + [
        (vec_id, 0, vec_id, True) for vec_id, *_ in edge_case_rows
    ]
    if dimensions == 4:
        # Without bound-based pruning, each vector would probe half of its label's roughly 20 cells.
        assert cell_assignments[0].count() < 4 * len(embeddings)


def test_links_duplicate_rows_but_not_rows_with_null_ids(spark):
    rows = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (3, [1.0, -0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    result_df = similar_vector_groups(spark.createDataFrame(rows, SCHEMA))
    assert values(result_df, *result_df.columns) == [
        (None, 0, None, True),
        (3, 2, 3, True),
        *[(5, 2, 3, False)] * 2,
    ]


def test_query_matches_reference_sql(spark, larger_tables):
    expected = run_sql(larger_tables, sql.NEAR_DUPLICATE_EMBEDDINGS)
    assert_same_rows(
        collect_records(near_duplicate_embeddings(spark, larger_tables)), expected
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = spark.createDataFrame(
        [(1, [3.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)], SCHEMA
    )
    for min_cosine, n_links in ((0.5, 1), (0.5 + 1e-12, 0)):
        assert values(
            similar_vector_groups(vectors_df, min_cosine=min_cosine), "n_links"
        ) == [n_links, n_links]
