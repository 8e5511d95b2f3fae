"""Sale-item lines: validation, typed sale lines, quarantine and returns.

A line is judged alone, so every rule is an expression over its own fields
and the whole cleaner is a narrow projection (no shuffle). One
``reject_reason`` column names the first rule a line fails; accepted and
quarantined lines are two filters on it, so every non-blank line lands in
exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions import (
    arity_sql,
    epoch_millis_sql,
    field_sql,
    signed_decimal_sql,
    split_sql,
    strip_zeros_sql,
    trade_seconds_sql,
    unit_price_sql,
    unsigned_decimal_sql,
    with_computed,
)
from tillwright.functions.money import MONEY_TYPE, QUANTITY_TYPE, SUM_MONEY_TYPE, SUM_QUANTITY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.sources.decode import LINEAGE

ITEM_ARITY = 20
# Header marker in f0 of item and payment files ("receipt number").
RECEIPT_HEADER = "流水号"
# Marker of void receipts in f0.
VOID_MARKER = "NNN"

# Reasons in the order they are tested.
ITEM_REASONS = ("arity", "header", "void", "negative", "short_time", "bad_time", "shop", "bad_number")

SALE_ITEM_COLUMNS = [
    "banner",
    "drop_day",
    "file_name",
    "line_no",
    "flow_no",
    "banner_code",
    "retailer_shop_code",
    "good_code",
    "trade_date_time",
    "trade_date_timestamp",
    "card_code",
    "quantity",
    "price",
    "amount",
    "day",
]

F0, F2, F3, F6, F9, F10, F11 = (field_sql(i) for i in (0, 2, 3, 6, 9, 10, 11))

# Rules shared by sale and return lines: exact arity, no header, not void.
_ARITY = f"{arity_sql()} <> {ITEM_ARITY}"
_HEADER = f"contains({F0}, '{RECEIPT_HEADER}')"
_VOID = f"contains({F0}, '{VOID_MARKER}')"

ITEM_REJECT_REASON = f"""CASE
    WHEN {_ARITY} THEN 'arity'
    WHEN {_HEADER} THEN 'header'
    WHEN {_VOID} THEN 'void'
    WHEN startswith({F9}, '-') OR startswith({F11}, '-') THEN 'negative'
    WHEN length({F2}) < 20 THEN 'short_time'
    WHEN trade_date_timestamp IS NULL THEN 'bad_time'
    WHEN length({F3}) < 4 THEN 'shop'
    WHEN NOT {unsigned_decimal_sql(F9)} OR NOT {unsigned_decimal_sql(F11)}
      OR try_cast({F9} AS {QUANTITY_TYPE}) IS NULL OR try_cast({F11} AS {MONEY_TYPE}) IS NULL THEN 'bad_number'
END"""


def item_fields(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Split item lines once and derive the parsed time columns every rule needs."""
    split = with_computed(decoded, f=split_sql())
    timed = with_computed(split, trade_date_time=trade_seconds_sql(F2))
    return with_computed(timed, trade_date_timestamp=epoch_millis_sql("trade_date_time", zone))


def judged_items(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Item lines with their split fields and ``reject_reason``."""
    return with_computed(item_fields(decoded, zone), reject_reason=ITEM_REJECT_REASON)


SALE_PROJECTION = [
    *LINEAGE,
    f"{F0} AS flow_no",
    "banner AS banner_code",
    f"substring({F3}, 1, 4) AS retailer_shop_code",
    f"{strip_zeros_sql(F6)} AS good_code",
    "trade_date_time",
    "trade_date_timestamp",
    "CAST(NULL AS string) AS card_code",
    f"try_cast({F9} AS {QUANTITY_TYPE}) AS quantity",
    f"{unit_price_sql(F10, F9)} AS price",
    f"try_cast({F11} AS {MONEY_TYPE}) AS amount",
    "to_date(substring(trade_date_time, 1, 10)) AS day",
]


def clean_sale_items(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed sale lines of the accepted item lines.

    ``day`` is the trade date, not the drop day, so a late line lands under
    the day it was sold. Repeated lines stay.
    """
    return judged_items(decoded, zone).where("reject_reason IS NULL").selectExpr(*SALE_PROJECTION)


def quarantine_sale_items(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rejected item lines with the first rule they fail and their text."""
    return (
        judged_items(decoded, zone)
        .where("reject_reason IS NOT NULL")
        .selectExpr(*LINEAGE, "reject_reason AS reason", "text")
    )


# Lines the sign rule alone rejects: otherwise well formed, f9 negative and
# both f9 and f11 signed decimal numbers.
_RETURN_LINE = f"""NOT ({_ARITY}) AND NOT {_HEADER} AND NOT {_VOID}
    AND startswith({F9}, '-') AND length({F2}) >= 20 AND trade_date_timestamp IS NOT NULL
    AND length({F3}) >= 4 AND {signed_decimal_sql(F9)} AND {signed_decimal_sql(F11)}"""


def return_lines(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return lines with retailer shop, trade day and signed quantity and amount."""
    return (
        item_fields(decoded, zone)
        .where(_RETURN_LINE)
        .selectExpr(
            "banner",
            f"substring({F3}, 1, 4) AS retailer_shop_code",
            "to_date(substring(trade_date_time, 1, 10)) AS day",
            f"try_cast({F9} AS {QUANTITY_TYPE}) AS quantity",
            f"try_cast({F11} AS {MONEY_TYPE}) AS amount",
        )
    )


def returns_by_shop_day(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return lines per retailer shop and trade day, with signed totals."""
    return (
        return_lines(decoded, zone)
        .groupBy("banner", "retailer_shop_code", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast(SUM_QUANTITY_TYPE).alias("quantity"),
            F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount"),
        )
    )


_DOT_MILLIS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}\\z'"


def normalize_fractional_times(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Whole-second text and epoch milliseconds of ``.fff`` sale times.

    Covers item lines with at least three fields that are not headers; a time
    not of the exact form ``yyyy-MM-dd HH:mm:ss.fff`` gives nulls.
    """
    return (
        with_computed(decoded.select(*LINEAGE, "text"), f=split_sql())
        .where(f"{arity_sql()} >= 3 AND NOT {_HEADER}")
        .selectExpr(
            *LINEAGE,
            f"{F2} AS raw_time",
            f"CASE WHEN {F2} RLIKE {_DOT_MILLIS} THEN substring({F2}, 1, length({F2}) - 4) END AS seconds_time",
        )
        .selectExpr("*", f"{epoch_millis_sql('seconds_time', zone)} AS epoch_ms")
    )
