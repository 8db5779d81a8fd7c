"""Detect near-duplicate documents with min-max hashing and verify them against their full shingle sets.

Each permutation of the shingles gives two signature values, its minimum and its maximum (Ji, Li, Yan,
Tian and Zhang, "Min-Max Hash for Jaccard Similarity", 2013). Documents that match on a whole signature band
share an LSH bucket. Only connected components are needed, so a bucket is never expanded into all its pairs:

1. Documents with identical shingle sets are grouped up front and reduced to one representative.
2. Each document is compared with two candidate neighbours, which connects a near-duplicate cluster
   of any size in linear work.
3. If a bucket still spans several components, documents outside the largest are compared with all the
   others, tile by tile, so that no edge between two components is missed.

Two exact bounds limit that work. Documents with too many unique shingles are pruned from large buckets,
and within a tile parity sketches filter out pairs that cannot reach the similarity threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, exprs, literal, named_exprs
from lockstep.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    distinct,
    generate_odd_multipliers,
    counts_to_offsets,
    mix64,
    compute_rolling_hashes,
)
from lockstep.llm.frames import (
    flat_map_batches,
    set_aside,
    get_shuffle_partitions,
    label_connected_components,
    with_computed_columns,
)
from lockstep.operators.skew import lookup
from lockstep.sources.workspace import staged

_INITIAL_PARTNERS = 2
_INITIAL_TILE_ROWS = 128
_SKETCH_BITS_PER_SHINGLE = 4
# Bounds are relaxed by this tolerance so that rounding errors never prune a true match.
_ROUNDING_TOLERANCE = 1e-9
# Small enough for a slice's shingles to stay in the CPU cache across all permutations.
_SIGNATURE_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        similarity: Minimum Jaccard similarity for two documents to match. The comparison is exact.
        shingle_words: Number of words per shingle.
        band_size: Signature values per band. Larger bands give fewer false positives but require more bands.
        miss_rate: Probability that a pair at exactly `similarity` shares no band. Determines the number of bands.
        tile_rows: Number of documents from a bucket that are compared together. Does not affect the result.
        seed: Seed for the permutations.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    band_size: int = 6
    miss_rate: float = 1e-6
    tile_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity < 1 and 0 < self.miss_rate < 1):
            raise ValueError("similarity and miss_rate must be between 0 and 1")
        if min(self.shingle_words, self.band_size, self.tile_rows) < 1:
            raise ValueError(
                "shingle_words, band_size and tile_rows must be at least 1"
            )

    @property
    def permutations(self) -> int:
        """Number of permutations: half the signature length, since each gives a minimum and a maximum."""
        num_bands = math.log(self.miss_rate) / math.log1p(
            -(self.similarity**self.band_size)
        )
        return math.ceil(num_bands / 2) * self.band_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words.of(pc.ascii_lower(texts))
        # Pad non-empty texts that are shorter than a shingle so that they produce one shingle.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        shingles = compute_rolling_hashes(padded, self.shingle_words)
        starts = counts_to_offsets(words.counts + padding)[:-1]
        counts = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(starts, counts, strict=True)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the per-permutation minima, then the maxima. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = counts_to_offsets(sizes)[:-1][sizes > 0]
        extrema = np.zeros((2, self.permutations, len(starts)), np.uint64)
        for index, multiplier in enumerate(
            generate_odd_multipliers(self.permutations, self.seed)
        ):
            permuted = shingles * multiplier
            np.minimum.reduceat(permuted, starts, out=extrema[0, index])
            np.maximum.reduceat(permuted, starts, out=extrema[1, index])
        signatures = np.zeros((len(sets), 2 * self.permutations), np.uint64)
        signatures[sizes > 0] = np.concatenate(extrema).T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band to a bucket key. A band holds only minima or only maxima, so its values match independently."""
        bands = signatures.reshape(len(signatures), -1, self.band_size)
        keys = np.arange(bands.shape[1], dtype=np.uint64)
        for position in range(self.band_size):
            keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, position])
        return keys.view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame, options: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each (doc_id, text) row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle produces one
    shingle; null or blank text produces none and never matches. ``component_id`` is the smallest doc_id in
    the connected component, and that document is kept. Rows with the same doc_id share a component.
    A row with a null doc_id never matches, has a null component and is kept. Other columns are ignored,
    and empty input gives empty output.
    """
    return _with_duplicate_groups(docs.select("doc_id", "text"), options)


def drop_near_duplicates(
    docs: DataFrame, options: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same doc_id and text are deduplicated, using a hash of their values as the tiebreaker.
    """
    df, restore = set_aside(docs, "doc_id", "text")
    non_text_columns = ", ".join(name for name in df.columns if name.lower() != "text")
    df = df.withColumns(
        named_exprs(row_key="md5(concat_ws(':', coalesce(string(doc_id), ''), text))")
    )
    kept_keys = (
        _with_duplicate_groups(df.select("doc_id", "text", "row_key"), options)
        .filter("kept")
        .select("row_key")
        .distinct()
    )
    # The window and the join share one shuffle, and each task drops its local duplicates before that shuffle.
    row_number = f"row_number() OVER (PARTITION BY row_key ORDER BY xxhash64(string(struct({non_text_columns}))))"
    return restore(
        df.withColumns(named_exprs(copy=row_number))
        .filter("copy = 1")
        .join(kept_keys, "row_key")
    )


def _with_duplicate_groups(docs: DataFrame, options: MinMaxHash) -> DataFrame:
    """Replace ``text`` with the three columns described in `find_near_duplicate_groups`."""
    schema = "n_shingles long, digest binary, buckets array<long>"
    signatures = staged(
        with_computed_columns(
            docs,
            partial(_compute_signatures, options),
            schema,
            slice_size=_SIGNATURE_SLICE_BYTES,
        ).drop("text")
    )

    eligible_docs = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = eligible_docs.groupBy("digest").agg(
        *aliased_exprs(first="min(doc_id)", buckets="any_value(buckets)")
    )
    exact_duplicates = lookup(
        eligible_docs.select("doc_id", "digest"), representatives, ["digest"]
    ).filter("doc_id != first")

    members = representatives.selectExpr(
        "first AS doc_id", "explode(buckets) AS bucket"
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*aliased_exprs(members="count(*)"))
        .filter("members > 1")
    )
    members = staged(lookup(members, shared_buckets, ["bucket"]))
    sets = _build_shingle_sets(
        docs.select("doc_id", "text").join(
            members.select("doc_id").distinct(), "doc_id"
        ),
        options,
    )
    members = staged(_prune_large_buckets(members, sets, options))

    initial_edges = staged(
        _confirmed(_first_pairs(members, sets, options), sets, options)
    )
    remaining_edges = _confirmed(
        _find_remaining_pairs(
            members, label_connected_components(initial_edges), sets, options
        ),
        sets,
        options,
    )
    components = label_connected_components(
        initial_edges.union(remaining_edges).union(
            exact_duplicates.select("doc_id", "first")
        )
    )

    labelled = lookup(
        signatures, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled = labelled.withColumns(
        named_exprs(component_id="coalesce(component_id, doc_id)")
    ).drop("digest", "buckets")
    return labelled.withColumns(named_exprs(kept="doc_id <=> component_id"))


def _compute_signatures(options: MinMaxHash, texts: pa.Array) -> dict:
    sets = options.shingle_sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "buckets": list(options.buckets(options.signatures(sets))),
    }


def _build_shingle_sets(candidates: DataFrame, options: MinMaxHash) -> DataFrame:
    """Compute ``shingles`` and their ``size``, ``sketch`` and ``version`` hash for each distinct (doc_id, text)."""

    def compute_shingle_columns(texts: pa.Array) -> dict:
        sets = options.shingle_sets(texts)
        return {
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "sketch": [compute_parity_sketch(shingles) for shingles in sets],
        }

    shingled = with_computed_columns(
        candidates.distinct(),
        compute_shingle_columns,
        "shingles array<long>, size long, sketch binary",
    )
    return staged(
        shingled.drop("text").withColumns(named_exprs(version="xxhash64(shingles)"))
    )


def compute_parity_sketch(shingles: np.ndarray) -> bytes:
    """Assign the shingles to a power-of-two number of bins and return one bit per bin, set if its count is odd.

    Shared shingles cancel, so the Hamming distance of two sketches is at most the size of the symmetric difference.
    """
    num_bins = max(64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(shingles.view(np.int64) & (num_bins - 1), minlength=num_bins) & 1
    ).tobytes()


def _prune_large_buckets(
    members: DataFrame, sets: DataFrame, options: MinMaxHash
) -> DataFrame:
    """Drop documents from large buckets if they share too few shingles to match even the smallest candidate.

    This empties buckets caused by a template or common passage, whose documents overlap but fall below the threshold.
    """
    large_buckets = members.filter(f"members > {options.tile_rows}")
    sets = sets.join(large_buckets.select("doc_id").distinct(), "doc_id")
    by_shingle = sets.selectExpr(
        "doc_id", "version", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        *aliased_exprs(doc_id="min(doc_id)", version="min(version)", sets="count(*)")
    ).filter("sets = 1")
    bounds = sets.drop("shingles").join(
        unique_shingles.groupBy("doc_id", "version").count(),
        ["doc_id", "version"],
        "left",
    )
    bounds = bounds.groupBy("doc_id").agg(
        *aliased_exprs(size="min(size)", shared="max(size - coalesce(count, 0))")
    )

    threshold = literal(options.similarity - _ROUNDING_TOLERANCE)
    candidates = lookup(
        large_buckets,
        staged(bounds.filter(f"shared >= {threshold} * size")),
        ["doc_id"],
    )
    candidates = lookup(
        candidates,
        candidates.groupBy("bucket").agg(*aliased_exprs(smallest="min(size)")),
        ["bucket"],
    )
    retained_members = candidates.filter(
        f"shared >= {threshold} * (size + smallest - shared)"
    ).select(members.columns)
    return members.filter(f"members <= {options.tile_rows}").union(retained_members)


def _first_pairs(members: DataFrame, sets: DataFrame, options: MinMaxHash) -> DataFrame:
    """Sample a few candidate neighbours per document by hash, since random edges connect a cluster best."""
    salt = f"pmod(xxhash64(bucket, doc_id), ceil(members / {min(options.tile_rows, _INITIAL_TILE_ROWS)}))"
    tiles = members.selectExpr(
        "doc_id", "doc_id AS component_id", f"xxhash64(bucket, {salt}) AS tile"
    )
    pairs = _find_candidate_pairs(tiles, sets, options, one_each=True)
    sample_groups = pairs.groupBy(
        "node", *exprs(f"pmod(hash(node, neighbour), {_INITIAL_PARTNERS})")
    )
    return sample_groups.agg(
        *aliased_exprs(neighbour="min_by(neighbour, xxhash64(node, neighbour))")
    )


def _find_remaining_pairs(
    members: DataFrame, components: DataFrame, sets: DataFrame, options: MinMaxHash
) -> DataFrame:
    """Return all candidate pairs that share a bucket but are still in different components."""
    members = lookup(
        members, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    members = staged(
        members.selectExpr(
            "bucket", "doc_id", "coalesce(component_id, doc_id) AS component_id"
        )
    )
    component_sizes = members.groupBy("bucket", "component_id").count()
    bucket_splits = component_sizes.groupBy("bucket").agg(
        *aliased_exprs(
            largest="max(struct(count, component_id)).component_id",
            outer_parts=f"ceil((sum(count) - max(count)) / {options.tile_rows})",
            inner_parts=f"ceil(max(count) / {options.tile_rows})",
        )
    )
    # The largest component's parts are numbered last, and no tile contains two of them.
    member_hash = "xxhash64(bucket, doc_id)"
    assignments = lookup(
        members, bucket_splits.filter("outer_parts > 0"), ["bucket"]
    ).withColumns(
        named_exprs(
            own=f"if(component_id = largest, outer_parts + pmod({member_hash}, inner_parts), pmod({member_hash}, outer_parts))",
            other="explode(sequence(0, outer_parts + if(component_id = largest, 0, inner_parts) - 1))",
        )
    )
    tile_key = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    tiles = assignments.filter("own != other").selectExpr(
        "doc_id", "component_id", tile_key
    )
    return _find_candidate_pairs(tiles, sets, options, one_each=False)


def _find_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, options: MinMaxHash, *, one_each: bool
) -> DataFrame:
    """Return the cross-component (node, neighbour) pairs within each tile that pass the sketch filter."""

    def find_pairs_in_batch(batch: pa.Array) -> dict:
        ids, components, sizes, sketches = (
            field.to_numpy(zero_copy_only=False) for field in batch.flatten().flatten()
        )
        offsets = counts_to_offsets(batch.value_lengths().to_numpy())
        pairs_by_tile = []
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            indices = start + np.lexsort((ids[start:end], sizes[start:end]))
            pairs = ids[indices][
                _filter_pairs_by_sketch(
                    components[indices],
                    sizes[indices],
                    sketches[indices],
                    options.similarity,
                )
            ]
            pairs_by_tile.append(
                _select_one_pair_per_node(pairs) if one_each else pairs
            )
        return dict(
            zip(("node", "neighbour"), np.concatenate(pairs_by_tile).T, strict=True)
        )

    # A tile costs far more to process than its size suggests, so partitions must not be coalesced by input size.
    df = lookup(tiles, sets.drop("shingles"), ["doc_id"]).repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    grouped_tiles = df.groupBy("tile").agg(
        *aliased_exprs(rows="collect_list(struct(doc_id, component_id, size, sketch))")
    )
    id_type = dict(tiles.dtypes)["doc_id"]
    return flat_map_batches(
        grouped_tiles,
        find_pairs_in_batch,
        f"node {id_type}, neighbour {id_type}",
        ["rows"],
        8 * options.tile_rows,
    )


def _filter_pairs_by_sketch(
    components: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, similarity: float
) -> np.ndarray:
    """Return cross-component index pairs that may reach `similarity`. Inputs must be sorted by ascending set size."""
    max_diff_ratio = (1 - similarity) / (1 + similarity) + _ROUNDING_TOLERANCE
    pairs = [np.empty((0, 2), np.int64)]
    folded = np.empty((0, 0), np.uint64)
    for i in range(len(sizes) - 1):
        width = len(sketches[i]) // 8
        if width != folded.shape[1]:
            # XOR-folding a wider sketch is equivalent to sketching the same set with fewer bins.
            folded = np.zeros((len(sizes), width), np.uint64)
            for j in range(i, len(sizes)):
                folded[j] = np.bitwise_xor.reduce(
                    np.frombuffer(sketches[j], np.uint64).reshape(-1, width)
                )
        candidates = i + np.flatnonzero(components[i:] != components[i])
        hamming_distances = np.bitwise_count(folded[candidates] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            np.maximum(hamming_distances, sizes[candidates] - sizes[i])
            <= max_diff_ratio * (sizes[candidates] + sizes[i])
        ]
        pairs.append(np.column_stack([np.full(len(candidates), i), candidates]))
    return np.concatenate(pairs)


def _select_one_pair_per_node(pairs: np.ndarray) -> np.ndarray:
    symmetric_pairs = np.concatenate([pairs, pairs[:, ::-1]])
    endpoints = symmetric_pairs.astype(np.uint64)
    symmetric_pairs = symmetric_pairs[
        np.argsort(mix64(endpoints[:, 0] * GOLDEN_RATIO_64 + endpoints[:, 1]))
    ]
    return symmetric_pairs[np.unique(symmetric_pairs[:, 0], return_index=True)[1]]


def _confirmed(pairs: DataFrame, sets: DataFrame, options: MinMaxHash) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    ).distinct()
    pairs = lookup(
        pairs, sets.selectExpr("doc_id AS node", "shingles AS own"), ["node"]
    )
    pairs = lookup(
        pairs,
        sets.selectExpr("doc_id AS neighbour", "shingles AS other"),
        ["neighbour"],
    )
    # overlap / (size(own) + size(other) - overlap) >= numerator / denominator, in integer arithmetic.
    numerator, denominator = (
        Fraction(str(options.similarity)).limit_denominator().as_integer_ratio()
    )
    overlap = "size(array_intersect(own, other))"
    matches = pairs.filter(
        f"{numerator + denominator}L * {overlap} >= {numerator}L * (size(own) + size(other))"
    )
    return matches.select("node", "neighbour")
