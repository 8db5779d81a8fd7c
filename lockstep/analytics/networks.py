"""Graph analytics for US insiders who buy together in coordinated groups.

A group of n parties yields O(n^2) pairs. Only `build_party_pairs` materializes them all, since they are its
output. Ring detection and influence scoring enumerate pairs in small groups, where the number per member is
bounded, and only count the rest. Parties with the same set of large groups are collapsed into a cohort
weighted by its size, and pairs are never generated for a cohort within its largest group.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lockstep.analytics.groups import US_GROUP_KEYS, get_coordinated_us_buyers
from lockstep.functions.parties import is_named
from lockstep.functions.sql import aliased_exprs, literal, named_exprs
from lockstep.operators.graphs import co_membership_rank, with_component_aggregates
from lockstep.operators.skew import lookup, tiled_pairs
from lockstep.options import FlagOptions, require
from lockstep.sources.workspace import checkpointed, staged

_GROUP_KEYS_SQL = ", ".join(US_GROUP_KEYS)
_MAX_SMALL_GROUP_SIZE = 64


def memberships(trades: DataFrame, options: FlagOptions = FlagOptions()) -> DataFrame:
    """Return one row per named buyer and coordinated group, as input for the other functions in this module."""
    return checkpointed(
        get_coordinated_us_buyers(trades, options)
        .filter(is_named("party"))
        .selectExpr(*US_GROUP_KEYS, "party")
    )


def build_party_pairs(buyers: DataFrame) -> DataFrame:
    """Return all party pairs that share a group, with the Jaccard overlap of their coordinated groups."""
    buyers_with_counts = lookup(buyers, buyers.groupBy("party").count(), ["party"])
    members = lookup(
        buyers_with_counts,
        buyers.groupBy(*US_GROUP_KEYS).agg(*aliased_exprs(members="count(*)")),
        US_GROUP_KEYS,
    )
    return (
        tiled_pairs(
            checkpointed(
                members.selectExpr("*", "struct(party, count AS groups) AS member")
            ),
            US_GROUP_KEYS,
        )
        .filter("first.party < second.party")
        .groupBy(*aliased_exprs(party_a="first.party", party_b="second.party"))
        .agg(
            *aliased_exprs(
                shared_groups="count(*)",
                issuers="count(DISTINCT issuer)",
                first_day="min(filing_day)",
                last_day="max(filing_day)",
                overlap="count(*) / (max(first.groups + second.groups) - count(*))",
            )
        )
    )


def find_party_rings(
    buyers: DataFrame, min_shared: int = 2, small_group: int = _MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Find connected components of parties, linking pairs that share at least `min_shared` groups.

    Pairs are enumerated in groups of up to `small_group` parties. This threshold does not affect the result.
    """
    require(min_shared >= 2, "min_shared must be at least 2")
    eligible_parties = (
        buyers.groupBy("party").count().filter(f"count >= {min_shared:d}")
    )
    network = _Network.of(
        lookup(buyers, eligible_parties, ["party"], "semi"), small_group
    )

    inter_cohort_links = network.meetings.filter(
        f"lesser_groups + int(in_largest) >= {min_shared:d}"
    )
    inter_cohort_links = checkpointed(
        inter_cohort_links.selectExpr("member", "partner", "partner.parties AS links")
    )
    intra_cohort_links = network.largest.filter(
        f"member.groups >= {min_shared:d}"
    ).selectExpr("*", "member.parties - 1 AS links")
    large_group_links = lookup(
        network.cohorts,
        _union_and_sum(
            "member", "links", intra_cohort_links, inter_cohort_links
        ).filter("links > 0"),
        ["member"],
    )
    small_group_links = network.acquaintances.filter(
        f"{min_shared:d} BETWEEN large_groups + 1 AND large_groups + small_groups"
    )
    links = checkpointed(
        large_group_links.selectExpr(
            "party AS node", "member.name AS neighbour", "links"
        ).union(small_group_links.selectExpr("party", "partner", "1L"))
    )
    edges = (
        links.drop("links")
        .union(inter_cohort_links.selectExpr("member.name", "partner.name"))
        .filter("node > neighbour")
    )
    node_degrees = links.groupBy("node").agg(*aliased_exprs(links="sum(links)"))
    rings = with_component_aggregates(
        node_degrees, edges, ring="min(node)", ring_size="count(*)"
    )
    return rings.selectExpr("node AS party", "ring", "ring_size", "links")


def compute_party_influence(
    buyers: DataFrame, small_group: int = _MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Compute each linked party's degree, total edge weight and PageRank. Scores sum to 1."""
    network = _Network.of(buyers, small_group)
    cohort_partner_counts = _union_and_sum(
        "member",
        "partners",
        network.largest.selectExpr("member", "group_size - 1 AS partners"),
        network.meetings.filter("NOT in_largest").selectExpr(
            "member", "partner.parties AS partners"
        ),
    )
    small_group_partners = network.acquaintances.filter("large_groups = 0").selectExpr(
        "party", "1L AS partners"
    )
    degrees = checkpointed(
        _union_and_sum(
            "party",
            "partners",
            lookup(network.cohorts, cohort_partner_counts, ["member"]),
            small_group_partners,
        )
    )
    ranks = co_membership_rank(
        network.memberships.withColumnRenamed("party", "node"), US_GROUP_KEYS
    )
    return degrees.join(ranks.withColumnRenamed("node", "party"), "party").selectExpr(
        "party",
        "partners",
        "strength",
        f"score / {literal(degrees.count() or 1)} AS score",
    )


@dataclass(frozen=True)
class _Network:
    """Co-membership graph of parties and cohorts.

    Attributes:
        memberships: One row per party and group, with ``group_size``. Excludes single-party groups.
        cohorts: The cohort (``member``) of each party that belongs to a large group.
        largest: Each cohort's largest group.
        meetings: Each cohort's co-occurring cohorts in large groups other than its largest.
        acquaintances: (party, partner) pairs that share a small group, with counts of shared
            ``small_groups`` and ``large_groups``.
    """

    memberships: DataFrame
    cohorts: DataFrame
    largest: DataFrame
    meetings: DataFrame
    acquaintances: DataFrame

    @classmethod
    def of(cls, buyers: DataFrame, small_group: int) -> "_Network":
        group_sizes = (
            buyers.groupBy(*US_GROUP_KEYS)
            .agg(*aliased_exprs(group_size="count(*)"))
            .filter("group_size > 1")
        )
        party_memberships = staged(lookup(buyers, group_sizes, US_GROUP_KEYS))
        large_group_buyers = party_memberships.filter(
            f"group_size > {small_group:d}"
        ).drop("group_size")
        cohorts = _assign_cohorts(large_group_buyers)
        cohort_memberships = _build_cohort_memberships(large_group_buyers, cohorts)
        largest_groups = _get_largest_groups(cohort_memberships)
        small_group_edges = _build_small_group_edges(
            party_memberships.filter(f"group_size <= {small_group:d}"),
            cohorts,
            cohort_memberships,
        )
        return cls(
            party_memberships,
            cohorts,
            largest_groups,
            _find_partners_outside_largest_group(cohort_memberships, largest_groups),
            small_group_edges,
        )


def _build_small_group_edges(
    small_group_buyers: DataFrame, cohorts: DataFrame, cohort_memberships: DataFrame
) -> DataFrame:
    members = lookup(small_group_buyers, cohorts, ["party"], "left")
    members = members.selectExpr(
        *US_GROUP_KEYS,
        "struct(party, member AS cohort) AS member",
        "group_size AS members",
    )
    pairs = (
        tiled_pairs(members, US_GROUP_KEYS)
        .groupBy("first", "second")
        .agg(*aliased_exprs(small_groups="count(*)"))
    )
    # Expand the cohort with fewer groups, so join fan-out is bounded by the smaller side of each pair.
    first_has_fewer_groups = "first.cohort.groups < second.cohort.groups"
    ordered_cohort_cols = named_exprs(
        member=f"if({first_has_fewer_groups}, first.cohort, second.cohort)",
        other=f"if({first_has_fewer_groups}, second.cohort, first.cohort)",
    )
    pairs = checkpointed(pairs.withColumns(ordered_cohort_cols))
    candidate_groups = lookup(
        pairs.select("member", "other").dropna().distinct(),
        cohort_memberships,
        ["member"],
    )
    shared_groups = lookup(
        candidate_groups,
        cohort_memberships.withColumnRenamed("member", "other"),
        [*US_GROUP_KEYS, "other"],
        "semi",
    )
    return lookup(
        pairs,
        shared_groups.groupBy("member", "other").count(),
        ["member", "other"],
        "left",
    ).selectExpr(
        "first.party",
        "second.party AS partner",
        "small_groups",
        "coalesce(count, 0) AS large_groups",
    )


def _assign_cohorts(buyers: DataFrame) -> DataFrame:
    """Return each party's cohort as ``member``, a struct of its minimum party name, party count and group count."""
    # Represent the set of groups as a 128-bit fingerprint, since the set may be too large for a single row.
    fingerprint_exprs = {
        f"half_{seed}": f"bit_xor(xxhash64({seed}, {_GROUP_KEYS_SQL}))"
        for seed in (1, 2)
    }
    party_fingerprints = buyers.groupBy("party").agg(
        *aliased_exprs(groups="count(*)", **fingerprint_exprs)
    )
    cohort_keys = ["groups", *fingerprint_exprs]
    cohorts = party_fingerprints.groupBy(*cohort_keys).agg(
        *aliased_exprs(member="struct(min(party) AS name, count(*) AS parties, groups)")
    )
    return checkpointed(
        lookup(party_fingerprints, cohorts, cohort_keys).selectExpr("party", "member")
    )


def _build_cohort_memberships(buyers: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return one row per cohort and group, with the group's cohort count (``members``) and party count (``group_size``)."""
    cohort_memberships = lookup(
        buyers, cohorts.filter("party = member.name"), ["party"]
    ).drop("party")
    group_sizes = cohort_memberships.groupBy(*US_GROUP_KEYS).agg(
        *aliased_exprs(members="count(*)", group_size="sum(member.parties)")
    )
    return staged(lookup(cohort_memberships, group_sizes, US_GROUP_KEYS))


def _get_largest_groups(cohort_memberships: DataFrame) -> DataFrame:
    largest_groups = cohort_memberships.groupBy("member").agg(
        *aliased_exprs(largest=f"max(struct(members, group_size, {_GROUP_KEYS_SQL}))")
    )
    return checkpointed(largest_groups.selectExpr("member", "largest.*"))


def _find_partners_outside_largest_group(
    cohort_memberships: DataFrame, largest_groups: DataFrame
) -> DataFrame:
    """Count each cohort's co-occurrences outside its largest group, and flag partners that are also in that group."""
    membership_keys = [*US_GROUP_KEYS, "member"]
    flagged_memberships = lookup(
        cohort_memberships,
        largest_groups.selectExpr(*membership_keys, "true AS is_largest"),
        membership_keys,
        "left",
    )
    co_occurrences = (
        tiled_pairs(
            flagged_memberships, US_GROUP_KEYS, first_where="is_largest IS NULL"
        )
        .groupBy(*aliased_exprs(member="first", partner="second"))
        .agg(*aliased_exprs(lesser_groups="count(*)"))
    )
    partner_groups = cohort_memberships.selectExpr(
        *US_GROUP_KEYS, "member AS partner", "true AS in_largest"
    )
    flagged_pairs = lookup(
        lookup(co_occurrences, largest_groups, ["member"]),
        partner_groups,
        [*US_GROUP_KEYS, "partner"],
        "left",
    )
    return flagged_pairs.selectExpr(
        "member", "partner", "lesser_groups", "in_largest IS NOT NULL AS in_largest"
    )


def _union_and_sum(
    key_col: str, value_col: str, left: DataFrame, right: DataFrame
) -> DataFrame:
    combined = left.select(key_col, value_col).union(right.select(key_col, value_col))
    return combined.groupBy(key_col).agg(
        *aliased_exprs(**{value_col: f"sum({value_col})"})
    )
