"""Product-master lines: good code to barcode, per snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions import (
    arity_sql,
    field_sql,
    split_sql,
    strip_zeros_sql,
    trim_sql,
    unsigned_decimal_sql,
    with_computed,
)
from tillwright.sources.decode import LINEAGE

PRODUCT_ARITY = 78
# Header marker in f0 of product-master files ("ABC class").
PRODUCT_HEADER = "ABC类别"

PRODUCT_REASONS = ("arity", "header", "no_barcode")

PRODUCT_REJECT_REASON = f"""CASE
    WHEN {arity_sql()} <> {PRODUCT_ARITY} THEN 'arity'
    WHEN contains({field_sql(0)}, '{PRODUCT_HEADER}') THEN 'header'
    WHEN {trim_sql(field_sql(3))} = '' THEN 'no_barcode'
END"""


def judged_products(decoded: DataFrame) -> DataFrame:
    """Product lines with split fields and ``reject_reason``."""
    return with_computed(with_computed(decoded, f=split_sql()), reject_reason=PRODUCT_REJECT_REASON)


def clean_products(decoded: DataFrame) -> DataFrame:
    """Good code (trimmed, then zero-stripped) and trimmed barcode per accepted line.

    Each ``(banner, drop_day)`` is its own snapshot; a good listed twice stays twice.
    """
    return (
        judged_products(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(
            *LINEAGE,
            f"{strip_zeros_sql(trim_sql(field_sql(1)))} AS dim_product_code",
            f"{trim_sql(field_sql(3))} AS bar_code",
        )
    )


def quarantine_products(decoded: DataFrame) -> DataFrame:
    """Rejected product lines with their reason and text."""
    return judged_products(decoded).where("reject_reason IS NOT NULL").selectExpr(
        *LINEAGE, "reject_reason AS reason", "text"
    )


def product_barcode_conflicts(products: DataFrame) -> DataFrame:
    """Goods with several barcodes in a snapshot, or a barcode set that changed.

    The barcode set of each ``(banner, drop_day, good)`` is built by one
    grouped aggregation; the previous snapshot holding the good comes from a
    ``lag`` over the good's snapshots, partitioned by ``(banner, good)`` so no
    partition holds more than one good's history.
    """
    sets = products.groupBy("banner", "drop_day", "dim_product_code").agg(
        F.array_sort(F.collect_set("bar_code")).alias("barcodes")
    )
    history = Window.partitionBy("banner", "dim_product_code").orderBy("drop_day")
    with_prev = sets.withColumn("previous", F.lag("barcodes").over(history))
    multiple = with_prev.where(F.size("barcodes") > 1).select(
        "banner",
        "drop_day",
        "dim_product_code",
        F.lit("multiple").alias("kind"),
        "barcodes",
        F.lit(None).cast("array<string>").alias("previous"),
    )
    changed = with_prev.where(F.col("previous").isNotNull() & (F.col("previous") != F.col("barcodes"))).select(
        "banner", "drop_day", "dim_product_code", F.lit("changed").alias("kind"), "barcodes", "previous"
    )
    return multiple.unionByName(changed)


def product_records(decoded: DataFrame) -> DataFrame:
    """As :func:`clean_products`, with the good's trimmed name and price text."""
    return (
        judged_products(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(
            *LINEAGE,
            f"{strip_zeros_sql(trim_sql(field_sql(1)))} AS dim_product_code",
            f"{trim_sql(field_sql(3))} AS bar_code",
            f"{trim_sql(field_sql(2))} AS name",
            f"{trim_sql(field_sql(5))} AS price",
        )
    )


def product_master_history(records: DataFrame) -> DataFrame:
    """Periods in which each record (good, barcode, name, price) stood in its retailer's snapshots.

    Snapshots are numbered per retailer, so a day without one ends no period.
    Within a period, a record's snapshot number less its place in the record's own
    order stays the same. Each window holds the snapshots of one retailer or record.
    """
    record = ["banner", "dim_product_code", "bar_code", "name", "price"]
    by_day = Window.partitionBy("banner").orderBy("drop_day")
    snapshots = records.select("banner", "drop_day").distinct().select(
        "banner", "drop_day", F.row_number().over(by_day).alias("snapshot"), F.lead("drop_day").over(by_day).alias("next_day")
    )
    own = records.select(*record, "drop_day").distinct().join(snapshots, ["banner", "drop_day"])
    period = F.col("snapshot") - F.row_number().over(Window.partitionBy(*record).orderBy("snapshot"))
    return (
        own.withColumn("period", period)
        .groupBy(*record, "period")
        .agg(F.min("drop_day").alias("valid_from"), F.date_sub(F.max_by("next_day", "snapshot"), 1).alias("valid_to"))
        .drop("period")
    )


def unit_costs(decoded: DataFrame) -> DataFrame:
    """Each good's unit cost in each snapshot: ``(banner, drop_day, good_code, unit_cost)``.

    The highest of several costs counts. Costs that are not plain numbers, or have
    more than twelve digits before the point, don't; six places after it are kept.
    """
    cost = trim_sql(field_sql(6))
    return (
        judged_products(decoded)
        .where("reject_reason IS NULL")
        .selectExpr(
            "banner",
            "drop_day",
            f"{strip_zeros_sql(trim_sql(field_sql(1)))} AS good_code",
            f"CASE WHEN {unsigned_decimal_sql(cost)} THEN try_cast({cost} AS decimal(18,6)) END AS unit_cost",
        )
        .groupBy("banner", "drop_day", "good_code")
        .agg(F.max("unit_cost").alias("unit_cost"))
        .where("unit_cost IS NOT NULL")
    )
