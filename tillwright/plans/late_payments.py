"""Turn unpaid sales into paid ones once their tenders arrive in the next day's drop."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators.enrich import ITEM_LINEAGE, STAGED_COLUMNS, build_final_rows
from tillwright.plans.feeds import clean_payments, clean_sale_items
from tillwright.plans.sales import DAILY_SCOPE, all_promotions, daily_staged_sales, dimension_maps, enrich_paid_rows
from tillwright.plans.scope import on_days
from tillwright.plans.warehouse import (
    FINAL_SCHEMA,
    SALES_PARTITIONS,
    STAGED_PARTITIONS,
    STAGED_SCHEMA,
    Warehouse,
    new_warehouse_path,
    shared_folder,
)


def late_tenders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Tenders without a sale line in their own drop, as ``(banner, drop_day, flow_no, late_type)`` of the drop before."""
    own = items.select("banner", "drop_day", F.col("flow_no").alias("flow_no_m"))
    return payments.join(own, ["banner", "drop_day", "flow_no_m"], "left_anti").select(
        "banner", F.date_sub("drop_day", 1).alias("drop_day"), F.col("flow_no_m").alias("flow_no"), F.col("pay_type").alias("late_type")
    )


def _stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back, so each use reads only the columns it needs."""
    path = f"{shared_folder(rows.sparkSession).rstrip('/')}/settlement-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settle_late_payments(warehouse: Warehouse, root: str) -> DataFrame:
    """Settle unpaid staged rows by the late tenders in ``root``; returns the rows added to the final table.

    Each unpaid row becomes one for each late tender of its receipt. Final sales
    are rebuilt for the trade days of settled rows, from all their staged rows
    with the promotions of their own drops, before the staged rows are replaced.
    So a run that stops in between is made good by the next, and a run after a
    finished one finds nothing to settle.
    """
    spark, zone = warehouse.spark, warehouse.zone
    late = _stored(late_tenders(clean_sale_items(spark, root, zone), clean_payments(spark, root)))
    unpaid = warehouse.staged().where("is_useful IS NULL")
    receipt = ["banner", "drop_day", "flow_no"]
    days: dict[str, set] = {}
    for banner, day in unpaid.join(late, receipt, "left_semi").select("banner", "day").distinct().collect():
        days.setdefault(banner, set()).add(day)
    scope = on_days(days)

    # All staged rows of these days, the unpaid ones once for each late tender. Kept, as the tables read here change below.
    # Only unpaid rows take part in the join; the others stay where they are read.
    staged = warehouse.staged().where(scope)
    matched = staged.where("is_useful IS NULL").join(late.withColumn("settled", F.lit(True)), receipt, "left")
    rows = staged.where("is_useful IS NOT NULL").unionByName(matched, allowMissingColumns=True)
    rows = _stored(rows.select(
        *[c for c in (*STAGED_COLUMNS, *ITEM_LINEAGE) if c not in ("pay_type", "is_useful")],
        F.coalesce("late_type", "pay_type").alias("pay_type"),
        F.when(F.col("settled"), 1).otherwise(F.col("is_useful")).alias("is_useful"),
        F.coalesce("settled", F.lit(False)).alias("settled"),
    ))

    product_map, shop_map = dimension_maps(spark, root)
    promotions = all_promotions(spark, root, False, zone)
    final = lambda paid: build_final_rows(paid, product_map, shop_map, promotions, DAILY_SCOPE, lineage=True)
    if days:
        warehouse._overwrite_partitions("final", final(rows.where("is_useful = 1")), FINAL_SCHEMA, SALES_PARTITIONS, scope)
        warehouse._overwrite_partitions("staged", rows, STAGED_SCHEMA, STAGED_PARTITIONS, scope)
    return final(rows.where("settled")).withColumn("payment_drop_day", F.date_add("drop_day", 1))


def daily_history(warehouse: Warehouse, root: str) -> None:
    """Fill the staged and final tables with the daily history of all retailers, the final one from the staged rows."""
    spark, zone, everything = warehouse.spark, warehouse.zone, F.lit(True)
    warehouse._overwrite_partitions("staged", daily_staged_sales(spark, root, zone), STAGED_SCHEMA, STAGED_PARTITIONS, everything)
    promotions = all_promotions(spark, root, False, zone)
    final = enrich_paid_rows(warehouse.staged().where("is_useful = 1"), *dimension_maps(spark, root), promotions, DAILY_SCOPE, lineage=True)
    warehouse._overwrite_partitions("final", final, FINAL_SCHEMA, SALES_PARTITIONS, everything)


def settle_late_payments_job(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load the daily history into a fresh warehouse and settle its late payments."""
    warehouse = Warehouse(spark, new_warehouse_path(spark), zone)
    daily_history(warehouse, root)
    return settle_late_payments(warehouse, root)
