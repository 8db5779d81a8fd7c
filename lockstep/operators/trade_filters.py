"""Owner-transaction predicates for the US ingest, shared by the filter and its funnel metrics."""

from itertools import accumulate

from pyspark.sql import DataFrame

from lockstep.functions.parties import is_individual
from lockstep.functions.sql import literals
from lockstep.options import FilingOptions

# Exchange-listed tickers are short and contain no dot; all others are assumed to be OTC or foreign.
_IS_LISTED = "length(ticker) BETWEEN 1 AND 6 AND NOT contains(ticker, '.')"


def funnel_steps(options: FilingOptions) -> dict[str, str]:
    """Map each funnel step to its cumulative predicate, which includes all preceding steps."""
    conditions = {
        "scanned": "true",
        "after_ticker": "true" if options.keep_otc else _IS_LISTED,
        "after_ten_percent": (
            "is_ten_percent_owner" if options.ten_percent_only else "true"
        ),
        "after_individuals": f"NOT {is_individual('owner_name')}",
        "kept": (
            f"transaction_code IN ({literals(options.code_list)})"
            if options.code_list
            else "false"
        ),
    }
    return dict(
        zip(
            conditions, accumulate(conditions.values(), "{} AND {}".format), strict=True
        )
    )


def filter_owner_transactions(
    transactions: DataFrame, options: FilingOptions = FilingOptions()
) -> DataFrame:
    """Filter to the configured codes and non-individual owners, and by default to listed issuers and ten-percent owners."""
    return transactions.filter(funnel_steps(options)["kept"])
