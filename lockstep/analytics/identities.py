"""Entity resolution for US filings: joint filers, issuer name variants and similar party names."""

from pyspark.sql import DataFrame

from lockstep.analytics.groups import (
    US_GROUP_KEYS,
    get_coordinated_us_buyers,
    filter_us_buys,
)
from lockstep.functions.parties import is_named
from lockstep.functions.sql import aliased_exprs, exprs, literals, named_exprs
from lockstep.functions.text import normalize_text, is_blank
from lockstep.operators.graphs import with_component_aggregates, star_edges
from lockstep.operators.similarity import find_similar_names
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed

# Placeholders that filers use when an issuer has no ticker.
_MISSING_TICKER_VALUES = ("", "NONE", "N/A", "NA")


def find_owner_families(trades: DataFrame) -> DataFrame:
    """Assign each named party to a family, defined as its connected component in the joint-filing graph."""
    party_filings = checkpointed(
        trades.filter(is_named("party"))
        .selectExpr("party AS node", "accession_url")
        .distinct()
    )
    # One edge per party per joint filing.
    edges = checkpointed(
        star_edges(party_filings, ["accession_url"])
        .groupBy("node", "neighbour")
        .count()
    )
    parties = (
        party_filings.selectExpr("node", "0L AS count")
        .unionByName(edges.drop("neighbour"))
        .groupBy("node")
        .agg(*aliased_exprs(joint_filings="sum(count)"))
    )
    families = with_component_aggregates(
        parties, edges, family="min(node)", family_size="count(*)"
    )
    return families.selectExpr(
        "node AS party", "family", "family_size", "joint_filings"
    )


def check_independent_buying(
    trades: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Check whether each coordinated group still meets `min_parties` when each family counts as one party."""
    families = find_owner_families(trades).selectExpr("party", "family")
    buyers = get_coordinated_us_buyers(trades, options).selectExpr(
        *US_GROUP_KEYS, "party"
    )
    return (
        lookup(buyers, families, ["party"], "left")
        .groupBy(*US_GROUP_KEYS)
        .agg(
            *aliased_exprs(
                parties="count(*)", families="count(DISTINCT coalesce(family, party))"
            )
        )
        .selectExpr("*", f"families >= {options.min_parties:d} AS independent")
    )


def estimate_chance_coordination(trades: DataFrame) -> DataFrame:
    """Compare observed and expected counts of family pairs buying on the same day, per issuer.

    The null model distributes each family's buy days randomly over all filing days between the issuer's first
    and last buy. Pairwise sums are derived from power sums to avoid materializing the family pairs.
    """
    families = find_owner_families(trades).selectExpr("party", "family")
    family_buy_days = checkpointed(
        lookup(filter_us_buys(trades), families, ["party"])
        .select(*US_GROUP_KEYS, "family")
        .distinct()
    )
    # The unpartitioned window is small: one row per calendar day.
    calendar = trades.select("filing_day").dropna().distinct()
    calendar = calendar.withColumns(
        named_exprs(day_no="bigint(row_number() OVER (ORDER BY filing_day))")
    )
    days_by_issuer = lookup(
        family_buy_days.groupBy(*US_GROUP_KEYS).count(), calendar, ["filing_day"]
    ).groupBy("issuer")
    issuer_stats = days_by_issuer.agg(
        *aliased_exprs(
            filing_days="max(day_no) - min(day_no) + 1",
            observed_pairs="sum(count * (count - 1) DIV 2)",
        )
    )

    def sum_pairwise_products(value_expr: str) -> str:
        decimal_expr = f"cast({value_expr} AS decimal(13))"
        return f"double(sum({decimal_expr}) * sum({decimal_expr}) - sum({decimal_expr} * {decimal_expr})) / 2"

    family_day_counts = lookup(
        family_buy_days.groupBy("issuer", "family").count(), issuer_stats, ["issuer"]
    )
    moment_exprs = aliased_exprs(
        families="count(*)",
        expected_pairs=f"{sum_pairwise_products('count')} / filing_days",
        variance=f"try_divide({sum_pairwise_products('count * (filing_days - count)')}, pow(filing_days, 2) * (filing_days - 1))",
    )
    return (
        family_day_counts.groupBy(*issuer_stats.columns)
        .agg(*moment_exprs)
        .filter("families > 1")
        .selectExpr(
            *("issuer", "families", "filing_days", "observed_pairs", "expected_pairs"),
            "observed_pairs / expected_pairs AS lift",
            "try_divide(observed_pairs - expected_pairs, sqrt(variance)) AS z_score",
        )
    )


def resolve_issuer_identities(trades: DataFrame) -> DataFrame:
    """Cluster issuer names that share a ticker or differ only in case or padding. Accepts raw or typed trades."""
    symbol_expr = f"if({normalize_text('ticker')} IN ({literals(_MISSING_TICKER_VALUES)}), NULL, {normalize_text('ticker')})"
    issuer_ticker_counts = (
        trades.groupBy("issuer", "ticker").count().filter(f"NOT {is_blank('issuer')}")
    )
    issuer_ticker_counts = checkpointed(
        issuer_ticker_counts.selectExpr(
            "issuer AS node", f"{symbol_expr} AS symbol", "count"
        )
    )
    match_keys = issuer_ticker_counts.selectExpr(
        "node",
        f"stack(2, 'name', {normalize_text('node')}, 'ticker', symbol) AS (kind, tag)",
    )
    nodes = issuer_ticker_counts.groupBy("node").agg(
        *aliased_exprs(row_count="sum(count)")
    )
    edges = star_edges(match_keys, ["kind", "tag"])
    identities = with_component_aggregates(
        nodes,
        edges,
        main_name="min(struct(-row_count, node)).node",
        spellings="count(*)",
    )
    symbols = (
        lookup(issuer_ticker_counts, identities, ["node"])
        .select("main_name", "symbol")
        .distinct()
    )
    tickers = symbols.groupBy("main_name").agg(
        *aliased_exprs(tickers="sort_array(collect_list(symbol))")
    )
    identities_with_tickers = lookup(identities, tickers, ["main_name"])
    return identities_with_tickers.selectExpr(
        "node AS issuer", "main_name", "row_count", "spellings", "tickers"
    )


def find_similar_parties(trades: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Fuzzy-match party names and flag whether the parties in each pair ever traded the same issuer."""
    party_issuers = checkpointed(
        trades.filter(is_named("party")).selectExpr("party", "issuer").distinct()
    )
    pairs = find_similar_names(
        party_issuers.selectExpr("party AS name").distinct(), threshold
    )
    issuers_a = lookup(
        party_issuers.selectExpr("party AS name_a", "issuer"), pairs, ["name_a"]
    )
    issuers_b = party_issuers.selectExpr("party AS name_b", "issuer", "true AS shared")
    return (
        lookup(issuers_a, issuers_b, ["name_b", "issuer"], "left")
        .groupBy(*exprs("name_a AS party_a", "name_b AS party_b", "similarity"))
        .agg(*aliased_exprs(same_issuer="count(shared) > 0"))
    )
