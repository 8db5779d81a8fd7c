"""Operators that add coordination flags to trade rows.

Input columns may be strings or typed. Unknown columns pass through, and existing flag columns are
overwritten in place. `scope` lists additional grouping columns, such as a file id. Groups are
aggregated and joined back rather than windowed, so no single task holds an entire skewed group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day, register_day
from lockstep.functions.numbers import decimal_number
from lockstep.functions.parties import fi_is_side, fi_party, us_party, us_side
from lockstep.functions.sql import exprs, identifier, literals, named_exprs
from lockstep.operators.coordination import coordinated_groups
from lockstep.operators.revisions import (
    TRADE_COLUMNS,
    deduplicate_revisions,
    distinct_trades,
    drop_history,
)
from lockstep.operators.skew import lookup
from lockstep.operators.sparse_join import sparse_lookup
from lockstep.operators.typed_trades import (
    canonicalize_headers,
    parse_locale_numbers,
    typed_fi_trades,
)
from lockstep.options import DIRECTIONS, FlagOptions, require
from lockstep.schemas import FI_TRADE_COLUMNS, FLAG_COLUMNS, require_columns
from lockstep.sources.workspace import staged

# Maps each grouping basis to its date column and output label.
_US_BASES = {
    "publication": ("filing_date", "issuer-filing-date"),
    "transaction": ("trade_date", "issuer-trade-date"),
}
_FI_DATES = {"publication": "pub_date", "transaction": "tx_date"}
_FI_BASIS = "issuer-date"

_METRICS_STRUCT = "struct(parties, span_abs, span_pct)"


def flag_us(
    trades: DataFrame, options: FlagOptions = FlagOptions(), scope: Sequence[str] = ()
) -> DataFrame:
    """Flag all US trades, including sells, for each issuer and day with coordinated buying.

    If there is no transaction_code column, every trade is treated as a buy.
    """
    rows = _with_us_day_and_side(trades, options)
    keys = [*scope, "issuer", "_day"]
    flagged = attach_flags(
        rows, _us_groups(rows.filter("_side = 'buy'"), keys, options), keys
    )
    return overlay_flags(flagged, _US_BASES[options.by][1]).drop("_day", "_side")


def us_buying_groups(
    trades: DataFrame, options: FlagOptions = FlagOptions(), scope: Sequence[str] = ()
) -> DataFrame:
    """Return statistics for the groups that `flag_us` flags, keyed by ``issuer`` and ``day``."""
    buys = _with_us_day_and_side(trades, options).filter("_side = 'buy'")
    return _us_groups(buys, [*scope, "issuer", "_day"], options).withColumnRenamed(
        "_day", "day"
    )


def flag_us_directional(
    trades: DataFrame,
    direction: str = "both",
    options: FlagOptions = FlagOptions(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Flag US buys and sells independently; each trade gets only the flags for its own side."""
    rows = _with_us_day_and_side(trades, options)
    keys = [*scope, "issuer", "_day", "_side"]
    groups = _us_groups(
        rows.filter(f"_side IN ({literals(_sides(direction))})"), keys, options
    )
    side_exprs = {
        side: f"if(_side = '{side}', _group, NULL)" for side in DIRECTIONS["both"]
    }
    flagged = _overlay_directional_flags(
        attach_flags(rows, groups, keys), side_exprs, _US_BASES[options.by][1]
    )
    return flagged.drop("_day", "_side", "_group")


def flag_fi(
    rows: DataFrame,
    options: FlagOptions = FlagOptions(),
    scope: Sequence[str] = (),
    order_by: Sequence[str] | None = None,
    security: Sequence[str] | None = None,
) -> DataFrame:
    """Filter register rows to buys, deduplicate them, and flag the coordinated ones.

    The result has canonical headers and numeric price and volume.

    Args:
        order_by: Tiebreaker for duplicates with the same status. Defaults to row_id, or to all
            columns if there is no row_id.
        security: Grouping columns that distinguish an issuer's securities. Defaults to whichever of
            currency and isin are present. Rows with a null in any of them are not flagged.
    """
    rows, missing_columns = conform_register_schema(rows, options.by)
    if order_by is None:
        order_by = (
            ["try_cast(row_id AS bigint)"]
            if "row_id" in rows.columns
            else [*map(identifier, rows.columns)]
        )
    buys = drop_history(rows.filter(fi_is_side("nature", "buy")), options.keep_history)
    buys = parse_locale_numbers(buys).withColumns(
        named_exprs(_party=fi_party("buyer", "associated"))
    )
    dedup_keys = [*scope, "_day", "_party", *TRADE_COLUMNS]
    buys = staged(
        deduplicate_revisions(buys, dedup_keys, order_by, options.prefer_revised)
    )
    keys = [
        *scope,
        "issuer",
        "_day",
        *(_security_columns(missing_columns) if security is None else security),
    ]
    groups = coordinated_groups(
        buys.selectExpr(*keys, "_party AS party", "price"), keys, "fi", options
    )
    return overlay_flags(attach_flags(buys, groups, keys), _FI_BASIS).drop(
        "_day", "_party", *missing_columns
    )


def flag_fi_directional(
    rows: DataFrame,
    direction: str = "both",
    options: FlagOptions = FlagOptions(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Flag Swedish buys and sells independently, preserving every row and its raw values.

    History rows and duplicates are excluded from the coordination test but still get their group's flags.
    """
    rows, missing_columns = conform_register_schema(rows, options.by)
    keys = [*scope, "issuer", "_day", *_security_columns(missing_columns)]
    typed_trades = typed_fi_trades(rows.selectExpr(*scope, "_day", *FI_TRADE_COLUMNS))
    dedup_keys = [*scope, "_day", "party", *TRADE_COLUMNS]
    trades = distinct_trades(
        typed_trades, _sides(direction), dedup_keys, options.keep_history
    )
    side_aggs = (
        f"max(if(side = '{side}', {_METRICS_STRUCT}, NULL)) AS _{side}"
        for side in DIRECTIONS["both"]
    )
    groups = (
        coordinated_groups(trades, ["side", *keys], "fi", options)
        .groupBy(*keys)
        .agg(*exprs(*side_aggs))
    )
    side_exprs = {
        f"_{side}": f"if({fi_is_side('nature', side)}, _{side}, NULL)"
        for side in DIRECTIONS["both"]
    }
    flagged = lookup(rows, staged(groups), keys, "left").withColumns(
        named_exprs(**side_exprs)
    )
    return _overlay_directional_flags(
        flagged, {"buy": "_buy", "sell": "_sell"}, _FI_BASIS
    ).drop("_day", *side_exprs, *missing_columns)


def conform_register_schema(
    rows: DataFrame, date_basis: str
) -> tuple[DataFrame, list[str]]:
    """Canonicalize headers, ensure all sixteen register columns exist, and add the grouping date as ``_day``.

    Returns the DataFrame and the names of the missing columns that were added as nulls.
    """
    rows = canonicalize_headers(rows)
    require_columns(rows, ["issuer", "nature", _FI_DATES[date_basis]], "Register rows")
    missing_columns = [name for name in FI_TRADE_COLUMNS if name not in rows.columns]
    new_columns = named_exprs(
        **dict.fromkeys(missing_columns, "string(NULL)"),
        _day=register_day(_FI_DATES[date_basis]),
    )
    return rows.withColumns(new_columns), missing_columns


def attach_flags(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_group``: the metrics of the row's coordinated group, or null. Null join keys never match."""
    # Staging gives Spark the size of the groups, so it shuffles the wide rows only if it cannot broadcast the groups.
    return sparse_lookup(
        rows, staged(groups.selectExpr(*keys, f"{_METRICS_STRUCT} AS _group")), keys
    )


def overlay_flags(rows: DataFrame, basis: str) -> DataFrame:
    """Expand ``_group`` into the five flag columns."""
    return rows.withColumns(
        named_exprs(**_flag_exprs(FLAG_COLUMNS, "_group", f"'{basis}'"))
    ).drop("_group")


def _flag_exprs(
    names: Sequence[str], group_expr: str, basis_expr: str
) -> dict[str, str]:
    metrics = (
        f"{group_expr} IS NOT NULL",
        f"coalesce({group_expr}.parties, 0)",
        f"{group_expr}.span_abs",
        f"{group_expr}.span_pct",
    )
    return dict(zip(names, (*metrics, basis_expr), strict=True))


def _overlay_directional_flags(
    rows: DataFrame, side_exprs: dict[str, str], basis: str
) -> DataFrame:
    """Add five flag columns per side, plus the five non-directional ones as copies of the buy side."""
    flags_by_side = {}
    for side, group_expr in side_exprs.items():
        names = [f"coordinated_{side}", f"coordinated_{side}_parties"]
        names += [
            f"coord_{side}_span_abs",
            f"coord_{side}_span_pct",
            f"coord_{side}_basis",
        ]
        flags_by_side[side] = _flag_exprs(
            names, group_expr, f"if({group_expr} IS NULL, '', '{basis}')"
        )
    base_flags = dict(zip(FLAG_COLUMNS, flags_by_side["buy"].values(), strict=True))
    return rows.withColumns(
        named_exprs(**flags_by_side["buy"], **flags_by_side["sell"], **base_flags)
    )


def _sides(direction: str) -> tuple[str, ...]:
    require(
        direction in DIRECTIONS,
        f"direction must be one of {tuple(DIRECTIONS)}, not {direction!r}",
    )
    return DIRECTIONS[direction]


def _security_columns(missing_columns: Sequence[str]) -> list[str]:
    return [name for name in ("currency", "isin") if name not in missing_columns]


def _with_us_day_and_side(trades: DataFrame, options: FlagOptions) -> DataFrame:
    date_column = _US_BASES[options.by][0]
    require_columns(trades, ["buyer", "issuer", "price", date_column], "US trades")
    side_expr = (
        us_side("transaction_code") if "transaction_code" in trades.columns else "'buy'"
    )
    return trades.withColumns(named_exprs(_day=iso_day(date_column), _side=side_expr))


def _us_groups(rows: DataFrame, keys: Sequence[str], options: FlagOptions) -> DataFrame:
    trades = rows.selectExpr(
        *keys, f"{us_party('buyer')} AS party", f"{decimal_number('price')} AS price"
    )
    # The totals and the medians both read this projection, so stage it to scan and parse the input only once.
    return coordinated_groups(staged(trades), keys, "us", options)
