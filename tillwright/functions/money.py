"""Quantities, amounts and unit prices."""

from __future__ import annotations

QUANTITY_TYPE = "decimal(18,3)"
MONEY_TYPE = "decimal(18,2)"
SUM_QUANTITY_TYPE = "decimal(28,3)"
SUM_MONEY_TYPE = "decimal(28,2)"

_UNSIGNED_DECIMAL = r"'^[0-9]+([.][0-9]+)?\\z'"
_SIGNED_DECIMAL = r"'^-?[0-9]+([.][0-9]+)?\\z'"


def unsigned_decimal_sql(x: str) -> str:
    """Digits, optionally a point and more digits; false for null."""
    return f"coalesce({x} RLIKE {_UNSIGNED_DECIMAL}, false)"


def signed_decimal_sql(x: str) -> str:
    """As :func:`unsigned_decimal_sql`, with an optional leading minus sign."""
    return f"coalesce({x} RLIKE {_SIGNED_DECIMAL}, false)"


def unit_price_sql(gross: str, quantity: str) -> str:
    """``gross / quantity`` in double precision, rounded to cents.

    Rounding is half-even on the exact binary value of the double quotient
    (``format_number`` formats through ``java.text.DecimalFormat``), so
    5.35 / 2 gives 2.67 and 4.45 / 2 gives 2.23. The result is null when the
    quantity is zero or the gross is not a number.
    """
    g, q = f"CASE WHEN {signed_decimal_sql(gross)} THEN try_cast({gross} AS double) END", f"try_cast({quantity} AS double)"
    quotient = f"CASE WHEN {q} <> 0 THEN ({g}) / {q} END"
    return f"try_cast(format_number({quotient}, '0.00') AS {MONEY_TYPE})"
