"""Numeric parsing and formatting expressions."""

from lockstep.functions.text import extract, substitute

_DECIMAL = r"(?U)^\s*+([-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?)\s*+\z"
_LOCALE_NUMBER = r"-?[0-9]+(?:[.,][0-9]+)?"


def decimal_number(text: str) -> str:
    """Parse text as a double, returning null unless the entire value is a finite decimal number.

    A plain cast would also accept 'NaN', 'Infinity' and '1d'.
    """
    number = f"double({extract(f'string({text})', _DECIMAL)})"
    # Modulo infinity leaves finite values unchanged and turns overflowed values into NaN.
    return f"nanvl({number} % double('inf'), NULL)"


def locale_number(text: str) -> str:
    """Parse the first number in text such as '1 234,56 SEK'. Its first dot or comma is the decimal separator."""
    digits = extract(
        f"replace(replace({text}, ' '), '\N{NO-BREAK SPACE}')", _LOCALE_NUMBER, 0
    )
    return f"double(replace({digits}, ',', '.'))"


def format_plain_number(number: str) -> str:
    """Format a double without scientific notation so it round-trips through `locale_number`."""
    fixed_point = substitute(f"format_string('%.340f', {number})", r"\.?0++\z", "")
    return f"if(contains(string({number}), 'E'), {fixed_point}, string({number}))"


def amount(price: str, quantity: str) -> str:
    """Multiply price by quantity, returning null unless both are positive."""
    return f"if({price} > 0 AND {quantity} > 0, {price} * {quantity}, NULL)"


def total(value: str, condition: str = "true") -> str:
    """Sum a double over rows matching `condition`, returning 0 if there are no non-null values."""
    return f"coalesce(sum(if({condition}, {value}, NULL)), 0D)"
