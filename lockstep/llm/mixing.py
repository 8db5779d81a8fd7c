"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The word budget is split into fixed-size blocks. Blocks are allocated to sources in proportion to their
targets by the highest-quotient method, then to each source's shards in the same way. Each shard treats its
documents, in seeded order, as a circular buffer and samples its quota of blocks from a seeded offset.

Windows over documents are always partitioned by shard, and windows over shards by source. If there are too
many sources for one task, they are ranked and aggregated in slices, with the same result.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.llm.frames import set_aside
from lockstep.operators.skew import lookup, max_group_rows, with_running_aggregates
from lockstep.options import require
from lockstep.sources.workspace import staged, stage_and_count

_WORD = literal(r"[^\x20\x09-\x0D]+")
_WORD_COUNT = f"bigint(regexp_count(coalesce(text, ''), {_WORD}))"
_WEIGHT_BITS = 32
_STRETCH = 4096


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target source mix.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get zero weight. Alternatively, a
            sequence assigned round-robin to the sources in code point order, with the null source last.
        scale: Output size as a multiple of the total input size.
        max_epochs: Maximum times a word may be sampled. A source's shortfall is redistributed by weight.
        block_words: Number of words per block.
        min_blocks: The block size is reduced if the mix would otherwise have fewer than this many blocks.
        shard_documents: Approximate documents per shard, raised to the square root of the source's document count
            if that is larger. One task ranks a source's shards, so their count must stay small for any source.
        seed: Seed for shard assignment, ordering within shards and the starting block.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    min_blocks: int = 100_000
    shard_documents: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        require(
            bool(weights) and min(weights) >= 0 and self.scale >= 0,
            "weights and scale must not be negative",
        )
        counts = (
            self.max_epochs,
            self.block_words,
            self.min_blocks,
            self.shard_documents,
        )
        require(
            min(counts) >= 1,
            "max_epochs, block_words, min_blocks and shard_documents must be at least 1",
        )


def plan_mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add the number of words to sample from each (doc_id, text, source) row.

    Adds ``size`` (word count, split on ASCII whitespace; 0 for null text), ``source_size``, the source's
    ``target`` and ``taken`` (words sampled, including repeats). Only the two documents at the boundaries of
    a shard's block range are partially sampled. Null is treated as a regular source, and all rows count,
    including duplicates and rows with a null doc_id. The result is independent of input partitioning.
    Existing columns with these names are overwritten, others are preserved, and empty input gives empty output.
    """
    df, restore = set_aside(docs, "doc_id", "text", "source")
    docs_per_shard = f"greatest({mixture.shard_documents}, sqrt(count(*)))"
    # Stage the lookup tables so that Spark knows their sizes and broadcasts them only if they are small enough.
    shard_counts = df.groupBy("source").agg(
        *aliased_exprs(shards=f"ceil(count(*) / {docs_per_shard})")
    )
    df = df.withColumns(
        named_exprs(size=_WORD_COUNT, lot=f"xxhash64({mixture.seed}L, doc_id, text)")
    )
    df = lookup(df, staged(shard_counts), ["source"], nulls_match=True)
    # A single non-null shard key lets the window and the final join share one shuffle.
    df = df.withColumns(
        named_exprs(shard="struct(source, pmod(lot, shards) AS number)")
    )

    shards = staged(
        df.groupBy("source", "shard").agg(*aliased_exprs(shard_size="sum(size)"))
    )
    sources = _compute_source_quotas(
        shards.groupBy("source").agg(*aliased_exprs(source_size="sum(shard_size)")),
        mixture,
    )
    shards = lookup(shards, sources, ["source"], nulls_match=True)
    shards = apportion(
        shards,
        votes="shard_size",
        seats="source_quota",
        within=["source"],
        ties="shard",
    )

    first_block = (
        f"pmod(xxhash64({mixture.seed}L, shard), greatest(ceil(shard_size / block), 1))"
    )
    sample_ranges = shards.selectExpr(
        *("shard", "source_size", "target", "greatest(shard_size, 1) AS ring"),
        f"{first_block} * block AS run_start",
        f"least(quota * block, {mixture.max_epochs} * shard_size) AS run_words",
    )
    word_offset = "sum(size) OVER (PARTITION BY shard ORDER BY lot, doc_id, size ROWS UNBOUNDED PRECEDING) - size"
    df = df.withColumns(named_exprs(place=word_offset)).join(
        staged(sample_ranges), "shard"
    )

    def count_words_before(offset: str) -> str:
        """Build SQL that counts a document's words before `offset` in its shard, including wraparounds."""
        return f"(({offset}) DIV ring * size + least(greatest(({offset}) % ring - place, 0), size))"

    sampled_words = f"{count_words_before('run_start + run_words')} - {count_words_before('run_start')}"
    return restore(
        df, size="size", source_size="source_size", target="target", taken=sampled_words
    )


def mix_sources(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the mixed corpus with the schema of `docs`, repeating each document as specified by `plan_mix`.

    Texts are never split, so a partially sampled document is rounded to the nearest number of copies.
    """
    df, restore = set_aside(docs, "doc_id", "text", "source")
    num_copies = "int((2 * taken + size) DIV greatest(2 * size, 1))"
    return restore(
        plan_mix(df, mixture).withColumns(
            named_exprs(copy=f"explode(array_repeat(true, {num_copies}))")
        )
    )


def apportion(
    parties: DataFrame,
    votes: str,
    seats: str,
    within: Sequence[str],
    ties: str,
    sliced: bool = False,
) -> DataFrame:
    """Allocate the `seats` of each `within` group by the Sainte-Laguë method, adding each party's ``quota``.

    A party's n-th seat has the quotient votes / (2n - 1), and the highest quotients win. Ties go to the
    smaller `ties` value, which must be unique within a group. A party's seat count is bounded by its share of
    (seats +/- half the number of parties), so only quotients in that range are generated.
    With `sliced`, each group is split across tasks and the group keys must not be null.
    """
    bounds = _with_group_aggregates(
        parties, within, sliced, all_votes=f"sum({votes})", rivals="count(*)"
    )
    vote_share = f"coalesce(try_divide({votes}, all_votes), 0)"
    margin = "(rivals / 2 + 1)"
    bounds = bounds.withColumns(
        named_exprs(
            sure=f"greatest(floor({vote_share} * ({seats} - {margin})), 0)",
            most=f"ceil({vote_share} * ({seats} + {margin}))",
        )
    )
    bounds = _with_group_aggregates(bounds, within, sliced, sure_seats="sum(sure)")
    # A dominant party has about as many quotients as there are parties, so generate them in chunks.
    candidates = bounds.selectExpr(
        "*",
        f"explode(sequence(sure + 1, greatest(most, sure + 1), {_STRETCH})) AS lowest",
    )
    seat_expr = f"explode(sequence(lowest, least(lowest + {_STRETCH - 1}, greatest(most, lowest))))"
    candidates = candidates.withColumns(named_exprs(seat=seat_expr))
    candidates = candidates.withColumns(
        named_exprs(
            turn=f"-{votes} / (2 * seat - 1)", is_last=f"{ties} IS NULL", one="1"
        )
    )
    candidates = with_running_aggregates(
        candidates,
        within,
        ["turn", "is_last", ties, "seat"],
        {"one": "sum"},
        sliced=sliced,
    )
    wins_seat = f"one_before < {seats} - sure_seats AND {votes} > 0"
    return candidates.groupBy(*parties.columns).agg(
        *aliased_exprs(quota=f"min(sure) + count_if({wins_seat})")
    )


def _with_group_aggregates(
    df: DataFrame, within: Sequence[str], sliced: bool, **aggregates: str
) -> DataFrame:
    """Add the named group aggregates to each row. With `sliced`, use a join so no task handles a whole group."""
    if sliced:
        return lookup(
            df, staged(df.groupBy(*within).agg(*aliased_exprs(**aggregates))), within
        )
    window = f"OVER (PARTITION BY {', '.join(within)})"
    return df.withColumns(
        named_exprs(
            **{name: f"{aggregate} {window}" for name, aggregate in aggregates.items()}
        )
    )


def _to_integer_weights(weights: Collection[float]) -> list[str]:
    """Scale the weights to proportional integer literals so that sums do not depend on summation order."""
    shift = _WEIGHT_BITS - math.frexp(max(weights))[1]
    return [f"{math.ceil(math.ldexp(weight, shift))}L" for weight in weights]


def _with_weights(sources: DataFrame, mixture: Mixture, sliced: bool) -> DataFrame:
    weights = mixture.weights
    if isinstance(weights, Mapping):
        source_literals = (
            "NULL" if source is None else literal(source) for source in weights
        )
        cases = map(
            "WHEN source <=> {} THEN {}".format,
            source_literals,
            _to_integer_weights(weights.values()),
        )
        return sources.withColumns(
            named_exprs(weight=f"CASE {' '.join(cases)} ELSE 0L END")
        )
    sources = sources.withColumns(named_exprs(one="1"))
    ranked = with_running_aggregates(
        sources, ["mix"], ["is_unnamed", "source"], {"one": "sum"}, sliced=sliced
    )
    return ranked.withColumns(
        named_exprs(
            weight=f"array({', '.join(_to_integer_weights(weights))})[one_before % {len(weights)}]"
        )
    )


def _compute_source_quotas(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` (in words), ``block`` (words per block) and ``source_quota`` to (source, source_size) rows."""
    new_columns = named_exprs(
        mix="0",
        is_unnamed="source IS NULL",
        supply=f"{mixture.max_epochs} * source_size",
    )
    sources, num_sources = stage_and_count(sources.withColumns(new_columns))
    sliced = num_sources > max_group_rows(sources)
    sources = _with_weights(sources, mixture, sliced)
    sources = _with_group_aggregates(
        sources, ["mix"], sliced, all_words="sum(source_size)", all_weight="sum(weight)"
    )
    word_budget = f"{literal(mixture.scale)} * all_words"

    # Water-filling: sources are exhausted in order of supply / weight. Each row computes the words per unit of weight
    # assuming exactly the preceding sources are exhausted. A wrong assumption underestimates it, so take the maximum.
    sources = sources.withColumns(
        named_exprs(lasts="coalesce(try_divide(supply, weight), double('inf'))")
    )
    order_by = ["lasts", "source"]
    aggregates = {"supply": "sum", "weight": "sum"}
    sources = with_running_aggregates(
        sources, ["mix"], order_by, aggregates, sliced=sliced
    )
    words_per_weight = f"max(if(weight > 0, ({word_budget} - supply_before) / (all_weight - weight_before), 0))"
    targets = _with_group_aggregates(
        sources, ["mix"], sliced, level=words_per_weight
    ).selectExpr(
        *("mix", "source", "source_size"),
        "least(double(supply), weight * level) AS target",
        f"least({mixture.block_words}, greatest(floor({word_budget} / {mixture.min_blocks}), 1)) AS block",
    )
    targets = _with_group_aggregates(
        targets, ["mix"], sliced, words="sum(bigint(round(target)))"
    )
    quotas = apportion(
        targets, "target", "bigint(round(words / block))", ["mix"], "source", sliced
    )
    return quotas.selectExpr(
        "source", "source_size", "target", "block", "quota AS source_quota"
    )
