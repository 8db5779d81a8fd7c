"""Find near-duplicate embeddings with an exact range join on L2-normalized vectors.

Pivots partition each label's vectors into Voronoi cells. A vector is also replicated to other cells where
the triangle inequality cannot rule out a match, so cells are joined independently and no pair is missed.
Each pair of cells is compared in only one of the two.

A cell is split into rings around its pivot, each half the join radius wide, and a ring into blocks that fit
in a task. Only nearby rings are compared. The innermost ring is fully connected without any comparison, so
a cluster of near-duplicates takes linear time regardless of its size. Block comparisons emit link counts and
a spanning forest, never the full list of pairs.

Pivots prune well on clustered vectors. No exact method prunes well on uniformly distributed,
high-dimensional vectors, where the join degrades to a blocked matrix product within each label.
"""

import math
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, exprs, named_exprs
from lockstep.llm.frames import flat_map_batches
from lockstep.operators.graphs import connected_components
from lockstep.operators.skew import lookup
from lockstep.options import require
from lockstep.sources.workspace import staged

_IS_USABLE = (
    "label IS NOT NULL AND vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
# Every distance bound is relaxed by this tolerance, so that rounding errors can only add comparisons.
_MARGIN = 1e-6
# Size limits for a run (a group of blocks shuffled together): number of blocks and total vector components.
_RUN_BLOCKS, _RUN_COMPONENTS = 4, 1 << 20


def similar_vector_groups(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    block_rows: int = 1024,
    max_pivots: int = 1024,
) -> DataFrame:
    """Link (vec_id, embedding, label) rows that share a label and have a cosine similarity of at least `min_cosine`.

    Each row gets ``n_links`` (number of directly linked rows), ``component_id`` (the smallest vec_id in its
    connected component) and ``kept`` (whether it has that id). Similarity is computed in double precision. A row
    has no links if its id, label or vector is null, or the vector is zero or has a null or non-finite component.
    Vectors of different dimensions are not compared, and duplicate rows link to each other. Other columns
    are ignored, and an empty input returns an empty result.

    Each label gets one pivot per `block_rows` distinct vectors, up to `max_pivots`. Neither affects the result.
    """
    require(-1 <= min_cosine < 1, "min_cosine must be at least -1 and below 1")
    require(
        min(block_rows, max_pivots) >= 1, "block_rows and max_pivots must be at least 1"
    )
    rows = vectors.selectExpr(
        "vec_id", "embedding", f"if({_IS_USABLE}, label, NULL) AS label"
    )
    points = rows.filter("label IS NOT NULL").groupBy("label", "embedding")
    points = points.agg(*aliased_exprs(first_id="min(vec_id)", copies="count(*)"))
    points = staged(
        points.withColumns(
            named_exprs(
                node="monotonically_increasing_id()", dimensions="size(embedding)"
            )
        )
    )

    assignments = _place(points, math.sqrt(2 - 2 * min_cosine), block_rows, max_pivots)
    links = staged(
        _core_links(assignments).unionByName(
            _block_links(assignments, min_cosine, block_rows)
        )
    )
    link_counts = links.groupBy("node").agg(*aliased_exprs(links="sum(links)"))
    edges = links.filter("node != neighbour").select("node", "neighbour").distinct()

    points = points.join(link_counts, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    points = points.withColumns(named_exprs(component="coalesce(component, node)"))
    points = lookup(
        points,
        points.groupBy("component").agg(*aliased_exprs(smallest="min(first_id)")),
        ["component"],
    )
    result = lookup(rows, points, ["label", "embedding"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
        "coalesce(smallest, vec_id) AS component_id",
    )
    return result.withColumns(named_exprs(kept="vec_id <=> component_id"))


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Convert embeddings of equal dimension to a matrix of L2-normalized rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    # Scaling by a power of two is exact, and keeps the squares within floating-point range.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * left @ right.T, 0))


def _place(
    points: DataFrame, radius: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each point to a ``ring`` in its home ``cell`` and in every cell that it is replicated to."""
    group_keys = ["label", "dimensions"]
    block_counts = points.groupBy(*group_keys).agg(
        *aliased_exprs(blocks=f"ceil(count(*) / {block_rows})")
    )
    points = lookup(points, block_counts, group_keys).withColumns(
        named_exprs(lot="xxhash64(embedding)")
    )
    sampled = points.groupBy(
        *group_keys, *exprs(f"pmod(lot, least(blocks, {max_pivots}))")
    )
    sampled = sampled.agg(*aliased_exprs(pivot="min(struct(lot, node, embedding))"))
    pivots = sampled.groupBy(*group_keys).agg(
        *aliased_exprs(pivots="sort_array(collect_list(pivot))")
    )
    blocks = points.groupBy(*group_keys, *exprs("pmod(lot, blocks)"))
    blocks = blocks.agg(
        *aliased_exprs(members="collect_list((node, copies, embedding))")
    )

    member_type = blocks.schema["members"].dataType.elementType.simpleString()
    schema = f"cell long, ring long, is_home boolean, member {member_type}"
    assign = partial(_assign_to_pivots, radius)
    return staged(
        flat_map_batches(
            lookup(blocks, pivots, group_keys), assign, schema, ["members", "pivots"], 1
        )
    )


def _assign_to_pivots(radius: float, members: pa.Array, pivots: pa.Array) -> dict:
    """Assign one block of points to cells and rings around their label's pivots."""
    members = members.flatten()
    pivots = pivots.flatten()
    centres = _normalize_embeddings(pivots.field("embedding"))
    pivot_dists = _pairwise_distances(centres, centres)
    # Pivots within one radius of each other would split a cluster and replicate it across their cells.
    selected = []
    for pivot in range(len(centres)):
        if (pivot_dists[pivot, selected] > radius).all():
            selected.append(pivot)

    dists = _pairwise_distances(
        _normalize_embeddings(members.field("embedding")), centres[selected]
    )
    home = dists.argmin(axis=1)[:, None]
    cells = np.arange(len(selected))
    min_dists = np.take_along_axis(dists, home, axis=1)
    # If x in p's cell matches y in q's cell, then d(x, q) <= r + d(y, q) <= r + d(y, p) <= 2r + d(x, p).
    may_match = dists <= min_dists + 2 * (radius + _MARGIN)
    # x must also be within r of the hyperplane bisecting p and q, since y lies on the other side.
    may_match &= (
        dists**2 - min_dists**2
        <= 2 * (radius + _MARGIN) * pivot_dists[np.ix_(selected, selected)][home[:, 0]]
    )
    is_replica_target = (home < cells) == ((home + cells) % 2 == 1)
    rows, cells = np.nonzero((home == cells) | (may_match & is_replica_target))
    return {
        "cell": pivots.field("node").take(selected).take(cells),
        "ring": ((dists[rows, cells] + _MARGIN) // (radius / 2)).astype(np.int64),
        "is_home": home[rows, 0] == cells,
        "member": members.take(rows),
    }


def _core_links(assignments: DataFrame) -> DataFrame:
    """Link all home points within half the radius of their pivot, as they must be within the radius of each other."""
    core = assignments.filter("ring = 0 AND is_home").select(
        "cell", "member.node", "member.copies"
    )
    totals = core.groupBy("cell").agg(
        *aliased_exprs(neighbour="min(node)", total="sum(copies)")
    )
    return lookup(core, totals, ["cell"]).selectExpr(
        "node", "neighbour", "total - copies AS links"
    )


def _block_links(
    assignments: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Compare each block of a cell's home points with the home and replicated blocks in nearby rings.

    Blocks are grouped into runs for the join, so each is shuffled once per paired run rather than per paired block.
    """
    ring_keys = ["cell", "ring", "is_home"]
    max_blocks_expr = f"{_RUN_COMPONENTS // block_rows} DIV max(size(member.embedding))"
    run_rows_expr = (
        f"{block_rows} * least(greatest({max_blocks_expr}, 1), {_RUN_BLOCKS})"
    )
    rings = staged(
        assignments.groupBy(*ring_keys).agg(
            *aliased_exprs(runs=f"ceil(count(*) / ({run_rows_expr}))")
        )
    )
    runs = lookup(assignments, rings, ring_keys).groupBy(
        *ring_keys, *aliased_exprs(run="pmod(xxhash64(member.node), runs)")
    )
    runs = runs.agg(*aliased_exprs(members="collect_list(member)"))

    # Allowing for rounding error, rings three apart can still contain a pair at exactly the radius.
    renames = {
        name: f"other_{name}" for name in ("ring", "is_home", "runs", "run", "members")
    }
    home_rings = rings.filter("is_home").withColumns(
        named_exprs(other_ring="explode(sequence(ring - 3, ring + 3))")
    )
    ring_pairs = home_rings.join(
        rings.withColumnsRenamed(renames), ["cell", "other_ring"]
    )
    ring_pairs = ring_pairs.filter(
        "NOT other_is_home OR other_ring >= greatest(ring, 1)"
    )
    tiles = ring_pairs.withColumns(
        named_exprs(run="explode(sequence(0, runs - 1))")
    ).hint("rebalance", *ring_keys, "run")
    first_run_expr = "if(other_is_home AND other_ring = ring, run, 0)"
    tiles = tiles.withColumns(
        named_exprs(other_run=f"explode(sequence({first_run_expr}, other_runs - 1))")
    )

    tiles = lookup(tiles, runs, [*ring_keys, "run"])
    tiles = lookup(
        tiles,
        runs.withColumnsRenamed(renames),
        ["cell", "other_ring", "other_is_home", "other_run"],
    )
    compare = partial(_compare_runs, min_cosine, block_rows)
    return flat_map_batches(
        tiles,
        compare,
        "node long, neighbour long, links long",
        ["members", "other_members"],
        1,
    )


def _compare_runs(
    min_cosine: float, block_rows: int, *runs: pa.Array
) -> pa.RecordBatch:
    """Apply `_compare_blocks` to every pair of blocks from two runs, which may be the same run."""
    sorted_runs = [
        points.take(pc.sort_indices(points.field("node")))
        for points in (run.flatten() for run in runs)
    ]
    left, right = (
        [points.slice(i, block_rows) for i in range(0, len(points), block_rows)]
        for points in sorted_runs
    )
    is_self_join = left[0].field("node")[0] == right[0].field("node")[0]
    pairs = (
        combinations_with_replacement(left, 2) if is_self_join else product(left, right)
    )
    return pa.concat_batches(
        [pa.record_batch(_compare_blocks(min_cosine, *pair)) for pair in pairs]
    )


def _compare_blocks(min_cosine: float, left: pa.Array, right: pa.Array) -> dict:
    """Return each linked point's number of ``links`` to the other block and the root of its connected component."""
    nodes = left.field("node").to_numpy()
    other_nodes = right.field("node").to_numpy()
    is_match = (
        _normalize_embeddings(left.field("embedding"))
        @ _normalize_embeddings(right.field("embedding")).T
        >= min_cosine
    )
    if np.isin(nodes[0], other_nodes):
        is_match &= nodes[:, None] < other_nodes
    rows, columns = np.nonzero(is_match)
    counts = np.bincount(rows, right.field("copies").to_numpy()[columns], len(left))
    other_counts = np.bincount(
        columns, left.field("copies").to_numpy()[rows], len(right)
    )

    roots = np.arange(len(left) + len(right))
    edges = np.column_stack([rows, len(left) + columns])
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    nodes = np.concatenate([nodes, other_nodes])
    counts = np.concatenate([counts, other_counts]).astype(np.int64)
    return {
        "node": nodes[counts > 0],
        "neighbour": nodes[roots][counts > 0],
        "links": counts[counts > 0],
    }
