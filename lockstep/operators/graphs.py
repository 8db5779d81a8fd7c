"""Iterative graph algorithms. Every pass is checkpointed, so losing an executor recomputes at most one pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.operators.skew import make_group_sum_transform, lookup, max_group_rows
from lockstep.options import require
from lockstep.sources.workspace import checkpointed, staged

_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in an undirected edge list (node, neighbour) with its ``component``.

    Each pass computes components within each partition. Only local components that share a node
    across partitions continue to the next pass, so even a long chain converges in a few passes.
    Node ids may be strings or numbers. The label is an arbitrary node of the component.
    """
    labels_by_pass = []
    while True:
        local_roots = checkpointed(
            _merge_within_partitions(edges, seed=len(labels_by_pass))
        )
        labels = local_roots.groupBy("node").agg(
            *aliased_exprs(component="min(root)", is_shared="min(root) != max(root)")
        )
        labels_by_pass.append(labels.drop("is_shared"))
        boundary_nodes = labels.filter("is_shared")
        if boundary_nodes.isEmpty():
            break
        root_conflicts = lookup(local_roots, boundary_nodes, ["node"]).filter(
            "root != component"
        )
        edges = root_conflicts.selectExpr(
            "root AS node", "component AS neighbour"
        ).distinct()

    result = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        component_mapping = result.selectExpr(
            "node AS component", "component AS merged_into"
        )
        joined = lookup(labels, component_mapping, ["component"], "left")
        result = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return result


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each partition's edges, returning one ``root`` per partition and node."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        encoded = pa.concat_arrays(
            [batch["names"].flatten() for batch in batches]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = np.concatenate([batch["lots"].flatten() for batch in batches])
        # Index the nodes in hash order, then link each root to its lowest neighbour until all edges are contracted.
        order = np.argsort(hashes)
        endpoints = np.argsort(order)[codes].reshape(-1, 2)
        nodes = encoded.dictionary.take(order)
        parent = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    edges = staged(edges)
    node_type = dict(edges.dtypes)["node"]
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    # Choose roots by a hash that is reseeded on each pass. Choosing by node id would barely shrink a sorted chain.
    hashes_expr = f"array(xxhash64({seed}, node), xxhash64({seed}, neighbour)) AS lots"
    # Rebalancing co-locates a node's edges and bounds partition size by splitting high-degree nodes.
    # Larger partitions mean fewer nodes that span several partitions.
    partitioned = symmetric_edges.hint("rebalance", "node").coalesce(
        1 + edges.count() // max_group_rows(edges)
    )
    return partitioned.selectExpr(
        "array(node, neighbour) AS names", hashes_expr
    ).mapInArrow(find_local_roots, f"node {node_type}, root {node_type}")


def co_membership_rank(
    memberships: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    relative_error: float = 0.001,
) -> DataFrame:
    """Compute the PageRank of each ``node``, weighting edges by the number of groups two nodes share.

    `memberships` has the group keys, ``node`` and ``group_size``, which must be at least 2. The result has
    node, strength (weighted degree) and a score with a mean of 1.

    Rank propagates from nodes to groups and back, so the edges are never materialized. Chebyshev acceleration
    cuts the iteration count to about a third. Iteration stops when no node's residual exceeds
    `relative_error` times the teleport term, which bounds every score's relative error by `relative_error`.
    """
    require(
        0 < damping < 1 and relative_error > 0,
        "damping must be between 0 and 1, and the error above 0",
    )
    sum_by_group = make_group_sum_transform(memberships, keys)
    sum_by_node = make_group_sum_transform(memberships, ["node"])
    state = sum_by_node(memberships, "strength", "group_size - 1").selectExpr(
        *keys,
        "node",
        "strength",
        "1D AS score",
        "1D AS previous",
        "double(NULL) AS weight",
    )
    pagerank_expr = f"({literal(1 - damping)} + {literal(damping)} * inflow)"
    update_exprs = named_exprs(
        score=f"previous + coalesce(weight, 1) * ({pagerank_expr} - previous)",
        previous="score",
        weight=f"1 / (1 - {literal(damping**2 / 4)} * coalesce(weight, 2))",
    )
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = sum_by_group(state, "pooled", "score / strength")
            state = sum_by_node(
                state, "inflow", "pooled - score / strength"
            ).withColumns(update_exprs)
        state = checkpointed(state)
        if state.filter(
            f"abs({pagerank_expr} - previous) > {literal(relative_error * (1 - damping))}"
        ).isEmpty():
            return state.groupBy("node").agg(
                *aliased_exprs(strength="max(strength)", score=f"max({pagerank_expr})")
            )


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, **aggregates: str
) -> DataFrame:
    """Add the named per-component aggregates to each row of `nodes`. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = checkpointed(
        labelled.withColumns(named_exprs(component="coalesce(component, node)"))
    )
    return lookup(
        labelled,
        labelled.groupBy("component").agg(*aliased_exprs(**aggregates)),
        ["component"],
    ).drop("component")


def star_edges(memberships: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect nodes that share a key with an edge from each to the smallest node, including a self-loop."""
    hubs = memberships.groupBy(*keys).agg(
        *aliased_exprs(neighbour="min(node)", last="max(node)")
    )
    return lookup(memberships, hubs.filter("neighbour != last"), keys).selectExpr(
        "node", "neighbour"
    )
