"""Payment lines: receipt tenders and their quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions import arity_sql, field_sql, split_sql, with_computed
from tillwright.functions.money import SUM_MONEY_TYPE
from tillwright.operators.items import RECEIPT_HEADER, VOID_MARKER
from tillwright.sources.decode import LINEAGE

PAYMENT_ARITY = 13

PAYMENT_REASONS = ("arity", "header", "void")

PAYMENT_COLUMNS = [*LINEAGE, "flow_no_m", "pay_type", "is_useful"]

PAYMENT_REJECT_REASON = f"""CASE
    WHEN {arity_sql()} <> {PAYMENT_ARITY} THEN 'arity'
    WHEN contains({field_sql(0)}, '{RECEIPT_HEADER}') THEN 'header'
    WHEN contains({field_sql(0)}, '{VOID_MARKER}') THEN 'void'
END"""


def judged_payments(decoded: DataFrame) -> DataFrame:
    """Payment lines with split fields and ``reject_reason``."""
    return with_computed(with_computed(decoded, f=split_sql()), reject_reason=PAYMENT_REJECT_REASON)


def clean_payments(decoded: DataFrame) -> DataFrame:
    """One tender per accepted payment line; nothing is trimmed or deduplicated."""
    return (
        judged_payments(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(*LINEAGE, f"{field_sql(0)} AS flow_no_m", f"{field_sql(3)} AS pay_type", "1 AS is_useful")
    )


def quarantine_payments(decoded: DataFrame) -> DataFrame:
    """Rejected payment lines with their reason and text."""
    return judged_payments(decoded).where("reject_reason IS NOT NULL").selectExpr(
        *LINEAGE, "reject_reason AS reason", "text"
    )


def pay_type_mix(payments: DataFrame) -> DataFrame:
    """Tenders and distinct receipts per retailer, drop day and pay type."""
    return payments.groupBy("banner", "drop_day", "pay_type").agg(
        F.count(F.lit(1)).alias("tenders"),
        F.count_distinct("flow_no_m").alias("receipts"),
    )


def tender_amounts(decoded: DataFrame) -> DataFrame:
    """Receipt and amount of each accepted payment line; an amount that is no plain number is null.

    The third decimal decides the rounding to two places, so later ones are left out.
    """
    number = rf"regexp_extract({field_sql(4)}, '^(-?[0-9]+(\\.[0-9]{{1,3}})?)([0-9]*)\\z', 1)"
    plain = rf"{field_sql(4)} RLIKE '^-?[0-9]+(\\.[0-9]+)?\\z'"
    return (
        judged_payments(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(
            "banner", "drop_day", f"{field_sql(0)} AS flow_no",
            f"CASE WHEN {plain} THEN round(try_cast({number} AS decimal(38,3)), 2) END AS tender",
        )
    )


def reconcile_tender_amounts(items: DataFrame, tenders: DataFrame) -> DataFrame:
    """Receipts whose tenders don't add up to their sale lines, or hold unreadable amounts.

    Both sides are summed per receipt before they are joined, so neither repeats the other.
    """
    receipt = ["banner", "drop_day", "flow_no"]
    sold = items.groupBy(*receipt).agg(F.sum("amount").cast(SUM_MONEY_TYPE).alias("sale_amount"))
    paid = tenders.groupBy(*receipt).agg(
        F.coalesce(F.sum("tender"), F.lit(0)).cast(SUM_MONEY_TYPE).alias("tender_amount"),
        F.count_if(F.col("tender").isNull()).alias("unreadable"),
    )
    difference = (F.col("tender_amount") - F.col("sale_amount")).cast(SUM_MONEY_TYPE)
    compared = sold.join(paid, receipt).withColumn("difference", difference)
    return compared.where("difference <> 0 OR unreadable > 0").select(
        *receipt, "sale_amount", "tender_amount", "difference", "unreadable"
    )
