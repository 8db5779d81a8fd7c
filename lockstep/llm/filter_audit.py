"""Audit the overlap between cleaning filters and how their order affects removal counts.

A funnel attributes each removal to the first filter that the document fails. This module evaluates every
document once against all filters and counts documents by their set of failed filters. The funnel for every
order is derived from that small aggregate, so no text is read twice or shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame

from lockstep.functions.sql import aliased_exprs, literals, named_exprs
from lockstep.llm.byte_transducer import ByteTransducer
from lockstep.llm.frames import set_aside, get_shuffle_partitions, with_computed_columns
from lockstep.options import require
from lockstep.sources.workspace import staged

_MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterRules:
    """Thresholds for filters A to D. Filter E (exact deduplication) has no settings.

    Attributes:
        min_words: Filter A: minimum word count.
        min_distinct_percent: Filter B: minimum distinct words as a percentage of all words. Case-sensitive.
        max_capital_percent: Filter C: maximum uppercase letters (A-Z) as a percentage of all code points.
        symbols: Filter D: ASCII characters that a text must not contain.
    """

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capital_percent: int = 5
    symbols: str = "#$%&*|"


def add_text_stats(docs_df: DataFrame, symbols: str = FilterRules.symbols) -> DataFrame:
    """Add ``n_code_points``, ``n_capitals``, ``n_symbols``, ``n_words`` and ``n_distinct_words`` for each ``text``.

    Counts are exact and cover the full text. Null text is treated as empty. Rows, including duplicates, are
    processed independently, without a shuffle. Columns of the same name are overwritten; all others are preserved.
    """
    schema = "n_code_points long, n_capitals long, n_symbols long, n_words long, n_distinct_words long"
    return with_computed_columns(
        docs_df, ByteTransducer(symbols).count, schema, slice_size=1 << 18
    )


def evaluate_filters(
    docs_df: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Add a ``failed`` column with the letters of the filters each (doc_id, text) row fails, and drop ``text``.

    A row fails E if any row with a smaller doc_id has the same text (by SHA-256), even if that row fails other
    filters. Rows tied for a text's smallest ID all pass E, and null IDs are excluded from deduplication.
    Null text is treated as empty. All other columns are preserved, and empty input produces empty output.
    """
    conditions = {
        "A": f"n_words < {rules.min_words}",
        "B": f"100 * n_distinct_words < {rules.min_distinct_percent} * n_words",
        "C": f"100 * n_capitals > {rules.max_capital_percent} * n_code_points",
        "D": "n_symbols > 0",
        "E": "doc_id IS NOT NULL AND is_first IS NULL",
    }
    df, restore_columns = set_aside(docs_df, "doc_id", "text")
    digest_columns = named_exprs(
        digest="unhex(sha2(coalesce(text, ''), 256))", text="''"
    )
    df = staged(add_text_stats(df, rules.symbols).withColumns(digest_columns))
    min_ids_df = df.groupBy("digest").agg(
        *aliased_exprs(doc_id="min(doc_id)", is_first="true")
    )
    # Including doc_id in the join key spreads duplicates of one text across tasks, which avoids skew.
    df = df.join(
        min_ids_df.repartition("digest", "doc_id"), ["digest", "doc_id"], "left"
    )
    failed_letters = ", ".join(
        f"if({condition}, '{letter}', '')" for letter, condition in conditions.items()
    )
    return restore_columns(df, failed=f"concat({failed_letters})").drop("text")


def audit_filters(
    results_df: DataFrame,
    group_expr: str = "source",
    filters: str = "ABCDE",
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute funnel metrics per ``part`` (the value of `group_expr`), ``filter_order`` and 1-based ``step``.

    The ``failed`` column of `results_df` lists each document's failed filters. Letters not in `filters` are ignored,
    and null means no failures. Metrics count the group's rows, including duplicates, and are 0 if none match:

    - ``kept``: rows remaining after this step. ``removed``: rows removed by this step.
    - ``redundant``: rows that fail this filter but were removed earlier. ``unique_fails``: rows that fail only it.
    - Each key in `losses`: rows removed by this step that satisfy that key's condition.
    - ``shapley``: rows removed by this filter, summed over all orders. Dividing by the number of orders gives the
      filter's Shapley value, which splits each document equally among the filters that it fails.

    A null group value becomes the empty string, and empty input produces empty output.
    """
    require(
        filters.isascii()
        and filters.isalpha()
        and len(set(filters)) == len(filters) <= _MAX_FILTERS,
        f"filters must be 1 to {_MAX_FILTERS} different letters",
    )
    losses = dict(losses or {})
    group_keys = aliased_exprs(
        part=f"coalesce(string({group_expr}), '')",
        failed=f"regexp_replace(coalesce(failed, ''), '[^{filters}]', '')",
    )
    loss_aggs = {name: f"count_if({condition})" for name, condition in losses.items()}
    failure_counts_df = results_df.groupBy(*group_keys).agg(
        *aliased_exprs(documents="count(*)", **loss_aggs)
    )

    # Each group has one row per set of failed filters. Repartition by group so one task computes all of its funnels.
    filter_orders = literals(map("".join, permutations(filters)))
    steps_df = (
        failure_counts_df.repartition(get_shuffle_partitions(results_df), "part")
        .selectExpr("*", f"explode(array({filter_orders})) AS filter_order")
        .selectExpr(
            "*",
            f"instr(translate(filter_order, failed, '{'-' * len(filters)}'), '-') AS removed_at",
        )
        .selectExpr("*", f"explode(sequence(1, {len(filters)})) AS step")
        .selectExpr("*", "contains(failed, substr(filter_order, step, 1)) AS fails")
    )

    def sum_if(condition: str, value: str = "documents") -> str:
        return f"sum(if({condition}, {value}, 0))"

    return steps_df.groupBy("part", "filter_order", "step").agg(
        *aliased_exprs(
            kept=sum_if("removed_at NOT BETWEEN 1 AND step"),
            removed=sum_if("removed_at = step"),
            redundant=sum_if("fails AND removed_at < step"),
            unique_fails=sum_if("fails AND length(failed) = 1"),
            **{name: sum_if("removed_at = step", name) for name in losses},
            shapley=sum_if(
                "fails",
                f"documents * ({math.factorial(len(filters))} DIV length(failed))",
            ),
        )
    )
