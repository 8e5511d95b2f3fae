"""Expressions shared by the feed cleaners.

Helpers named ``*_sql`` return Spark SQL expression text, composed into one
expression per output column and parsed once on the JVM; the others wrap
them as ``Column`` objects. Everything runs inside Spark's generated code;
nothing here evaluates Python per row.
"""

from tillwright.functions.fields import arity, arity_sql, field, field_sql, split_sql, with_computed
from tillwright.functions.money import signed_decimal_sql, unit_price_sql, unsigned_decimal_sql
from tillwright.functions.text import strip_zeros_sql, trim_sql
from tillwright.functions.times import (
    DEFAULT_ZONE,
    epoch_millis_sql,
    local_text_to_epoch_millis,
    promotion_date_sql,
    promotion_instant_sql,
    promotion_minutes_sql,
    trade_seconds_sql,
)

__all__ = [
    "arity",
    "arity_sql",
    "field",
    "field_sql",
    "split_sql",
    "with_computed",
    "signed_decimal_sql",
    "unit_price_sql",
    "unsigned_decimal_sql",
    "strip_zeros_sql",
    "trim_sql",
    "DEFAULT_ZONE",
    "epoch_millis_sql",
    "local_text_to_epoch_millis",
    "promotion_date_sql",
    "promotion_instant_sql",
    "promotion_minutes_sql",
    "trade_seconds_sql",
]
