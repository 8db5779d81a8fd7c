"""An exact similarity join on names, using the Jaccard similarity of their character trigrams."""

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.operators.frames import with_column_once
from lockstep.operators.skew import lookup, tiled_pairs
from lockstep.options import require
from lockstep.sources.workspace import staged

# Names with more trigrams than this would produce too many trigram pairs, so they are indexed by single trigrams.
_LONG_NAME_THRESHOLD = 100
# The 64-bit words of a name's bitmask. A single word would saturate and fail to distinguish long names.
_MASK_COLUMNS = ("mask_0", "mask_1", "mask_2", "mask_3")
# A few bitwise operations reject nearly all pairs in a tile, so one task can handle a large tile.
_TILE_SIDE = 8192


def _trigrams(name: str) -> str:
    return f"array_distinct(regexp_extract_all({name}, '(?s)(?=(...)).', 1))"


def find_similar_names(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all pairs (name_a, name_b) of the distinct ``name`` values with a similarity of at least `threshold`.

    Uses prefix filtering: with trigrams sorted rarest first, the first two that similar names share
    must occur near the start of both lists. Names are compared only if they share such a pair of
    rare trigrams. There are no false negatives, and common words such as 'FUND' generate no candidates.

    Two names are compared only under their first shared signature, in the task that joins them on it.
    Each pair is therefore generated once, and only names are shuffled, never pairs.
    """
    require(0 < threshold <= 1, "threshold must be above 0 and at most 1")
    signatures = _explode_signatures(
        staged(_sort_trigrams_by_frequency(names)), threshold
    )
    signature_counts = signatures.groupBy("signature").agg(
        *aliased_exprs(members="count(*)")
    )
    # Join counts back only for groups that need multiple tiles; all other groups default to a size of 1.
    with_counts = lookup(
        signatures,
        staged(signature_counts.filter(f"members > {_TILE_SIDE}")),
        ["signature"],
        "left",
    )
    pairs = tiled_pairs(
        with_counts.fillna(1, "members"),
        ["signature"],
        first_where="as_shorter",
        side=_TILE_SIDE,
    )
    candidates = pairs.filter(_is_candidate(threshold)).selectExpr(
        "least(first.name, second.name) AS name_a",
        "greatest(first.name, second.name) AS name_b",
        "first.size + second.size AS sizes",
    )
    overlap_expr = (
        f"size(array_intersect({_trigrams('name_a')}, {_trigrams('name_b')}))"
    )
    with_overlap = with_column_once(candidates, "common", overlap_expr)
    scored = with_overlap.selectExpr(
        "name_a", "name_b", "common / (sizes - common) AS similarity"
    )
    # Materialize the pairs so Spark cannot push a caller's filters into the join ahead of its cheap predicates.
    return staged(scored.filter(f"similarity >= {literal(threshold)}"))


def _is_candidate(threshold: float) -> str:
    """Build a predicate that ``first`` and the longer ``second`` may be similar and share no earlier signature.

    The cheapest checks come first.
    """
    # Each bit that differs between the masks implies a trigram that only one of the names has.
    hamming_distance = " + ".join(
        f"bit_count(first.{word} ^ second.{word})" for word in _MASK_COLUMNS
    )
    predicates = [
        f"{hamming_distance} <= (first.size + second.size) * {literal((1 - threshold) / (1 + threshold))} + 1e-9D",
        f"first.size / second.size >= {literal(threshold)}",
        "(first.size < second.size OR first.size = second.size AND first.name < second.name)",
        "second.as_longer",
        "NOT arrays_overlap(first.skipped, second.skipped)",
    ]
    return " AND ".join(predicates)


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each name's trigrams in ascending frequency order, their count, and a bitmask of their hashes."""
    trigrams = names.selectExpr("name", f"explode({_trigrams('name')}) AS trigram")
    # Spark underestimates exploded rows. Staging gives it the counts' actual size, so it does not broadcast the wrong side.
    with_counts = lookup(
        trigrams, staged(trigrams.groupBy("trigram").count()), ["trigram"]
    )
    bit = f"pmod(hash(trigram), {64 * len(_MASK_COLUMNS)})"
    mask_exprs = {
        word: f"bit_or(if({bit} DIV 64 = {i}, shiftleft(1L, {bit} % 64), 0L))"
        for i, word in enumerate(_MASK_COLUMNS)
    }
    return with_counts.groupBy("name").agg(
        *aliased_exprs(
            rarest="sort_array(collect_list(struct(count, trigram))).trigram",
            size="int(count(*))",
            **mask_exprs,
        )
    )


def _explode_signatures(sorted_trigrams: DataFrame, threshold: float) -> DataFrame:
    """Return one row per name and ``signature`` (one or two rare trigrams), with the rarer trigrams it ``skipped``.

    ``as_shorter`` and ``as_longer`` mark the signatures used when the name is the shorter or longer of a pair.
    """

    def build_slack_expr(min_overlap: float) -> str:
        return f"size - int(ceil({literal(min_overlap)} * size - 1e-9D))"

    # At most `slack` unshared trigrams precede a name's first shared trigram. The shorter name of a
    # pair requires a higher overlap ratio.
    shorter_min_overlap = 2 * threshold / (1 + threshold)
    with_slack = sorted_trigrams.withColumns(
        named_exprs(
            slack=build_slack_expr(threshold),
            shorter_slack=build_slack_expr(shorter_min_overlap),
        )
    )
    # When i equals j, the signature is a single trigram. This covers names that may match a long name
    # or may match on just one trigram.
    signature_filter = f"if(i = j, size >= {literal(threshold * _LONG_NAME_THRESHOLD)} OR size - slack = 1, size <= {_LONG_NAME_THRESHOLD})"
    last_index = f"if(size <= {_LONG_NAME_THRESHOLD}, least(slack + 1, size - 1), i)"
    as_longer = f"(i = j) = (size > {_LONG_NAME_THRESHOLD} OR size - slack = 1)"
    skipped = "array_remove(slice(rarest, 1, j), rarest[i])"
    return (
        with_slack.selectExpr("*", "explode(sequence(0, slack)) AS i")
        .selectExpr("*", f"explode(sequence(i, {last_index})) AS j")
        .filter(signature_filter)
        .selectExpr(
            "concat(rarest[i], rarest[j]) AS signature",
            f"struct({', '.join(_MASK_COLUMNS)}, size, name, {skipped} AS skipped, {as_longer} AS as_longer) AS member",
            "greatest(i, j - 1) <= shorter_slack AS as_shorter",
        )
    )
