"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997; Beyer et al., 2007), in pure Spark SQL.

A sketch is the sorted k smallest hashes of a text's distinct word shingles. It is a uniform sample of the
shingles that is consistent across texts. The sketch of a union is the bottom k of its parts' sketches, so
chunks of a long text, or all documents from a source, can be merged without rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, identifier, literal, named_exprs
from lockstep.llm.frames import set_aside, get_shuffle_partitions
from lockstep.options import require

_WORD = literal(r"[^\x20\x09-\x0D]+")
_HASH_BITS, _HEX_DIGITS = 63, 16
_LARGEST_HASH = (1 << _HASH_BITS) - 1
_EMPTY_SKETCH = "cast(array() AS array<bigint>)"


@dataclass(frozen=True)
class BottomK:
    """Bottom-k sketch configuration. Methods take and return SQL expressions.

    Sketches can only be merged or compared if they were built with the same configuration.

    Attributes:
        size: Number of hashes to keep (k). Estimates are exact below k distinct shingles; otherwise the
            relative error is about 1 / sqrt(k).
        shingle_words: Words per shingle. A shorter text with at least one word is one shingle. Case is ignored.
        part_shingles: Shingles per chunk when sketching a text. Bounds the sort size without affecting results.
    """

    size: int = 128
    shingle_words: int = 5
    part_shingles: int = 1024

    def __post_init__(self) -> None:
        require(self.size >= 2, "size must be at least 2")
        require(
            min(self.shingle_words, self.part_shingles) >= 1,
            "shingle_words and part_shingles must be at least 1",
        )

    def sketch(self, text: str) -> str:
        """Build the sketch of a full text. The sketch is empty if the text is null or has no words."""
        words = f"regexp_extract_all(lower(make_valid_utf8(coalesce({text}, ''))), {_WORD}, 0)"
        num_shingles = f"greatest(size(words) - {self.shingle_words - 1}, 1)"
        starts = (
            f"sequence(part, least(part + {self.part_shingles - 1}, {num_shingles}))"
        )
        shingle = f"slice(words, start, {self.shingle_words})"
        hashes = (
            f"transform({starts}, start -> shiftrightunsigned(xxhash64({shingle}), 1))"
        )
        merged = self.merge("so_far", self._sampled_by(hashes, "so_far"))
        aggregated = f"aggregate(sequence(1, {num_shingles}, {self.part_shingles}), {_EMPTY_SKETCH}, (so_far, part) -> {merged})"
        # Bind the words to a lambda argument so the text is tokenized once, however often they are referenced.
        return f"transform(array({words}), words -> if(size(words) = 0, {_EMPTY_SKETCH}, {aggregated}))[0]"

    def merge(self, sketch: str, other: str) -> str:
        """Merge two sketches into the sketch of the union of their shingles."""
        return f"slice(sort_array(array_union({sketch}, {other})), 1, {self.size})"

    def distinct_shingles(self, sketch: str) -> str:
        """Estimate the distinct shingle count with the unbiased k-minimum-values (KMV) estimator."""
        estimate = f"{self.size - 1} * pow(2, {_HASH_BITS}) / {self._ceiling(sketch)}"
        return f"if(size({sketch}) < {self.size}, size({sketch}), {estimate})"

    def resemblance(self, sketch: str, other: str) -> str:
        """Estimate the Jaccard similarity of two shingle sets. Two empty sketches have a similarity of 1."""
        intersection_size = f"size(array_intersect({sketch}, {other}))"
        union_size = f"size({self._sampled_by(sketch, other)}) + size({self._sampled_by(other, sketch)}) - {intersection_size}"
        return f"if(size({sketch}) + size({other}) = 0, 1D, {intersection_size} / ({union_size}))"

    def containment(self, sketch: str, other: str) -> str:
        """Estimate the fraction of the shingles of `sketch` that also occur in `other`, or 1 if `sketch` is empty.

        The result is null if the other set is so much larger that no hash of `sketch` falls in its sampled range.
        """
        intersection_size = f"size(array_intersect({sketch}, {other}))"
        return f"if(size({sketch}) = 0, 1D, try_divide({intersection_size}, size({self._sampled_by(sketch, other)})))"

    def _ceiling(self, sketch: str) -> str:
        """Return the hash threshold up to which the sketch contains every shingle of its text."""
        return f"coalesce(get({sketch}, {self.size - 1}), {_LARGEST_HASH}L)"

    def _sampled_by(self, hashes: str, sketch: str) -> str:
        return f"filter({hashes}, sampled -> sampled <= {self._ceiling(sketch)})"


def sketch_to_fingerprint(sketch: str) -> str:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return f"lower(array_join(transform({sketch}, written -> lpad(hex(written), {_HEX_DIGITS}, '0')), ''))"


def fingerprint_to_sketch(fingerprint: str) -> str:
    """Decode a fingerprint into a sketch. Inverse of `sketch_to_fingerprint`."""
    return f"transform(regexp_extract_all({fingerprint}, '.{{{_HEX_DIGITS}}}', 0), read -> bigint(conv(read, 16, 10)))"


def fingerprint_texts(
    docs_df: DataFrame, bottom_k: BottomK = BottomK(), prefix: str = ""
) -> DataFrame:
    """Add the ``sketch`` of each full ``text``, its hex-encoded ``fingerprint`` and the estimated ``n_shingles``.

    All four column names start with `prefix`. Identical texts get identical fingerprints. A text that is null or
    has no words gets an empty fingerprint. Rows, including duplicates, are sketched independently with no shuffle.
    Output columns overwrite any with the same name, other columns are preserved, and empty input gives empty output.
    """
    sketch_col = identifier(f"{prefix}sketch")
    sketched_df = docs_df.withColumns(
        named_exprs(**{f"{prefix}sketch": bottom_k.sketch(identifier(f"{prefix}text"))})
    )
    derived_exprs = {
        f"{prefix}fingerprint": sketch_to_fingerprint(sketch_col),
        f"{prefix}n_shingles": bottom_k.distinct_shingles(sketch_col),
    }
    return sketched_df.withColumns(named_exprs(**derived_exprs))


def compare_sketches(
    df: DataFrame, other_names: Sequence[str], bottom_k: BottomK = BottomK()
) -> DataFrame:
    """Compare each row's ``sketch`` with its ``<name>_sketch`` for every name in `other_names`.

    Adds the Jaccard similarity as ``near_<name>`` and the containment of the first in the second as
    ``within_<name>``. Both range from 0 to 1 and are null if either sketch is null; see `BottomK` for empty sketches.
    """
    metrics = {"near": bottom_k.resemblance, "within": bottom_k.containment}
    metric_exprs = {
        f"{prefix}_{name}": metric("sketch", identifier(f"{name}_sketch"))
        for prefix, metric in metrics.items()
        for name in other_names
    }
    return df.withColumns(named_exprs(**metric_exprs))


def merge_sketches(
    df: DataFrame, keys: Sequence[str], bottom_k: BottomK = BottomK()
) -> DataFrame:
    """Group by `keys`, including null keys, and return each group's merged ``sketch`` and ``n_shingles``.

    Null, empty and duplicate sketches do not affect the result. To handle skew, a hot key's hashes are
    distributed across all tasks, and each task emits only its smallest hashes.
    """
    require(len(keys) >= 1, "keys must name at least one column")
    df, restore_columns = set_aside(
        df.select(*map(identifier, keys), "sketch"), "sketch"
    )
    keys = df.columns[:-1]
    hashes_df = df.selectExpr(*keys, "explode_outer(sketch) AS hash").distinct()
    # Spark only applies a window group limit before the shuffle up to this threshold. Above it, salt the key.
    if bottom_k.size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hashes_df = _keep_smallest_hashes(
            hashes_df,
            [*keys, f"pmod(hash, {get_shuffle_partitions(df)})"],
            bottom_k.size,
        )
    merged_df = (
        _keep_smallest_hashes(hashes_df, keys, bottom_k.size)
        .groupBy(*keys)
        .agg(*aliased_exprs(sketch="sort_array(collect_list(hash))"))
    )
    return restore_columns(merged_df, n_shingles=bottom_k.distinct_shingles("sketch"))


def _keep_smallest_hashes(
    hashes_df: DataFrame, partition_by: Sequence[str], limit: int
) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY hash NULLS LAST)"
    return hashes_df.withColumns(named_exprs(rank=rank)).filter(f"rank <= {limit}")
