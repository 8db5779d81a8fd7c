"""Queries for insider network analysis and entity resolution of parties and issuers."""

from pyspark.sql import DataFrame, SparkSession

from lockstep.analytics import identities, networks
from lockstep.queries.inputs import read_typed_us_trades
from lockstep.sources.tables import read_table


def us_party_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of US insiders who buy in the same coordinated groups, and how often they co-occur."""
    return networks.build_party_pairs(
        networks.memberships(read_typed_us_trades(spark, data_dir))
    )


def us_party_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of insiders linked by repeated coordinated buying."""
    return networks.find_party_rings(
        networks.memberships(read_typed_us_trades(spark, data_dir))
    )


def us_party_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank insiders by centrality in the coordinated buying network."""
    return networks.compute_party_influence(
        networks.memberships(read_typed_us_trades(spark, data_dir))
    )


def us_owner_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reporting owners into families that file jointly, such as a fund, its partner and its manager."""
    return identities.find_owner_families(read_typed_us_trades(spark, data_dir))


def us_flag_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which flagged groups contain independent owner families, to avoid false positives from related funds."""
    return identities.check_independent_buying(read_typed_us_trades(spark, data_dir))


def us_chance_coordination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify issuers whose unrelated insiders buy on the same days more often than chance, given their activity."""
    return identities.estimate_chance_coordination(
        read_typed_us_trades(spark, data_dir)
    )


def us_issuer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each US issuer's spelling variants, former names and tickers to a single identity."""
    return identities.resolve_issuer_identities(
        read_table(spark, data_dir, "us_trades")
    )


def similar_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate party names, since two spellings of one insider can cause a false coordination flag."""
    return identities.find_similar_parties(read_typed_us_trades(spark, data_dir))
