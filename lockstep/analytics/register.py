"""Revision analysis and watchlist alerts for the Swedish register."""

from itertools import batched

from pyspark.sql import DataFrame

from lockstep.analytics.groups import FI_GROUP_KEYS, evaluate_fi_groups
from lockstep.functions.parties import normalize_status
from lockstep.functions.sql import aliased_exprs, literal
from lockstep.functions.text import IGNORE_CASE, is_valid_pattern, matches
from lockstep.operators.as_of import join_as_of
from lockstep.operators.coordination import group_price_stats, with_verdicts
from lockstep.operators.revisions import IS_HISTORY, PUBLISHED_TRADE
from lockstep.operators.skew import lookup
from lockstep.options import FlagOptions
from lockstep.sources.workspace import checkpointed

_PATTERN = "coalesce(issuer_pattern, '')"
_PATTERNS_PER_PASS = 500


def compute_history_impact(
    trades_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """Return buy groups whose coordination test result depends on whether History rows are included."""
    buys_df = (
        trades_df.filter("is_buy")
        .groupBy(*PUBLISHED_TRADE)
        .agg(*aliased_exprs(only_history=f"bool_and({IS_HISTORY})"))
    )
    variants_df = buys_df.selectExpr(
        "*",
        "explode(if(only_history, array(true), array(true, false))) AS with_history",
    )
    evaluated_df = with_verdicts(
        group_price_stats(variants_df, [*FI_GROUP_KEYS, "with_history"]), "fi", options
    )
    outcome = "struct(passes, parties, span_abs)"
    return (
        evaluated_df.groupBy(*FI_GROUP_KEYS)
        .agg(
            *aliased_exprs(
                kept=f"max(if(with_history, {outcome}, NULL))",
                dropped=f"max(if(with_history, NULL, {outcome}))",
            )
        )
        .filter("kept.passes != coalesce(dropped.passes, false)")
        .selectExpr(
            *FI_GROUP_KEYS,
            "if(kept.passes, 'gained', 'lost') AS effect",
            "coalesce(dropped.parties, 0) AS parties",
            "kept.parties AS parties_with_history",
            "dropped.span_abs",
            "kept.span_abs AS span_with_history",
        )
    )


def compare_revisions(trades_df: DataFrame) -> DataFrame:
    """As-of join each Revised row to the latest History row for the same party, security and transaction date."""
    join_keys = ["issuer", "party", "isin", "tx_day"]
    normalized_df = trades_df.selectExpr(
        "row_id",
        *join_keys,
        "pub_day",
        "price",
        "volume",
        f"{normalize_status('status')} AS word",
    )
    superseded_df = normalized_df.filter(
        "word = 'history' AND issuer IS NOT NULL AND tx_day IS NOT NULL"
    )
    history_df = superseded_df.selectExpr(
        "*", "struct(row_id, pub_day, price, volume) AS old"
    )
    return join_as_of(
        normalized_df.filter("word = 'revised'"),
        history_df,
        join_keys,
        "pub_day",
        "old",
    ).selectExpr(
        "row_id",
        "old.row_id AS history_row_id",
        "datediff(pub_day, old.pub_day) AS days_later",
        "old.price AS old_price",
        "price AS new_price",
        "old.volume AS old_volume",
        "volume AS new_volume",
    )


def find_invalid_watches(watches_df: DataFrame) -> DataFrame:
    """Return watches whose pattern is not a valid regular expression."""
    return watches_df.filter(f"NOT {is_valid_pattern(_PATTERN)}")


def build_watch_alerts(
    trades_df: DataFrame, watches_df: DataFrame, options: FlagOptions = FlagOptions()
) -> DataFrame:
    """For each watch, return the issuers that match its pattern and have a coordinated buy or sell group.

    A missing pattern matches every issuer; an invalid pattern matches none. Patterns are treated as
    configuration and inlined as literals in the query plan, in bounded batches per scan of the
    issuers. This compiles each regex once and avoids a cross join between issuers and watches.
    """
    issuers_df = checkpointed(
        evaluate_fi_groups(trades_df, options)
        .filter("passes")
        .groupBy("issuer")
        .agg(
            *aliased_exprs(
                buy_groups="count_if(side = 'buy')",
                sell_groups="count_if(side = 'sell')",
                last_day="max(pub_day)",
            )
        )
    )
    valid_watches_df = watches_df.filter(is_valid_pattern(_PATTERN)).selectExpr(
        "watch_id", "desk", f"{_PATTERN} AS pattern"
    )
    patterns = (
        row.pattern
        for row in valid_watches_df.select("pattern").distinct().toLocalIterator()
    )

    matched_df = issuers_df.selectExpr("*", "'' AS pattern").limit(0)
    for batch in batched(patterns, _PATTERNS_PER_PASS):
        match_exprs = ", ".join(
            f"if({matches('issuer', IGNORE_CASE + pattern)}, {literal(pattern)}, NULL)"
            for pattern in batch
        )
        matched_df = matched_df.unionByName(
            issuers_df.selectExpr(
                "*", f"explode(array_compact(array({match_exprs}))) AS pattern"
            )
        )
    return lookup(matched_df, valid_watches_df, ["pattern"]).selectExpr(
        "watch_id", "desk", "issuer", "buy_groups", "sell_groups", "last_day"
    )
