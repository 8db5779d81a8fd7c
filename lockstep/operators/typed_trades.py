"""Parse raw trade rows into the typed party, date, numeric and side columns used by every analysis."""

from pyspark.sql import DataFrame

from lockstep.functions.dates import iso_day, register_day
from lockstep.functions.headers import canonical_column_name
from lockstep.functions.numbers import amount, decimal_number, locale_number
from lockstep.functions.parties import fi_is_side, fi_party, us_party, us_side
from lockstep.functions.sql import named_exprs
from lockstep.functions.text import normalize_text
from lockstep.schemas import deduplicate_column_names


def typed_us_trades(trades: DataFrame) -> DataFrame:
    """Parse price and shares as numbers, and add party, trade_day, filing_day, code, side and amount."""
    typed = trades.withColumns(
        named_exprs(
            party=us_party("buyer"),
            trade_day=iso_day("trade_date"),
            filing_day=iso_day("filing_date"),
            price=decimal_number("price"),
            shares=decimal_number("shares"),
            code=normalize_text("transaction_code"),
            side=us_side("transaction_code"),
        )
    )
    return typed.withColumns(named_exprs(amount=amount("price", "shares")))


def parse_locale_numbers(df: DataFrame) -> DataFrame:
    """Convert the register's price and volume columns to doubles, if present."""
    dtypes = dict(df.dtypes)
    numeric_exprs = {
        name: (
            locale_number(name)
            if dtypes[name] == "string"
            else f"nanvl(double({name}), NULL)"
        )
        for name in ("price", "volume")
        if name in dtypes
    }
    return df.withColumns(named_exprs(**numeric_exprs))


def typed_fi_trades(trades: DataFrame) -> DataFrame:
    """Parse price and volume as numbers, and add party, pub_day, tx_day, is_buy and is_sell."""
    return parse_locale_numbers(trades).withColumns(
        named_exprs(
            party=fi_party("buyer", "associated"),
            pub_day=register_day("pub_date"),
            tx_day=register_day("tx_date"),
            is_buy=fi_is_side("nature", "buy"),
            is_sell=fi_is_side("nature", "sell"),
        )
    )


def canonicalize_headers(df: DataFrame) -> DataFrame:
    """Map English, abbreviated or Swedish register headers to canonical names. On a collision, the first takes precedence."""
    names = deduplicate_column_names(map(canonical_column_name, df.columns))
    return df if names == df.columns else df.toDF(*names)
