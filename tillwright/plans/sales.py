"""Staged and final sales: one retailer's range load and the full daily history.

*Staged* rows are sale lines joined to their tenders and barcodes; *final*
rows are the paid staged rows enriched with canonical product and shop codes
and the promotions in force at the time of sale.

The range load scopes every join by retailer: payments of every drop in the
range can pay a line, and the product master and promotions come from the
range's last drop. The daily history instead treats each ``(retailer, drop)``
as its own load, so ``(banner, drop_day)`` joins every key and the shuffles
spread over all drops at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import items as item_ops
from tillwright.operators import payments as payment_ops
from tillwright.operators import products as product_ops
from tillwright.operators import promotions as promo_ops
from tillwright.operators.enrich import build_final_rows, build_staged_rows
from tillwright.plans.feeds import decoded
from tillwright.plans.scope import default_scope, require_drops
from tillwright.sources.line_tables import read_table

DAILY_SCOPE = ("banner", "drop_day")
RANGE_SCOPE = ("banner",)


def range_inputs(spark: SparkSession, root: str, banner: str, start, end, zone: str = DEFAULT_ZONE):
    """Cleaned items and payments of the range, and the product master of its last drop."""
    items = item_ops.clean_sale_items(decoded(spark, root, "items", banner, start, end), zone)
    payments = payment_ops.clean_payments(decoded(spark, root, "payments", banner, start, end))
    products = product_ops.clean_products(decoded(spark, root, "products", banner, end, end))
    return items, payments, products


def promotions_of_drop(
    spark: SparkSession, root: str, banner: str, day, include_item_total: bool = False, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Normalised promotions of one retailer's drop."""
    return promo_ops.normalize_promotions(
        decoded(spark, root, "promotions", banner, day, day), include_item_total, zone
    )


def build_staged_sales(
    spark: SparkSession, root: str, banner: str | None = None, start=None, end=None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Staged rows of one retailer's drops in ``[start, end]``.

    Fails with :class:`~tillwright.plans.scope.MissingDropError`, before any
    output, when a day of the range lacks the retailer's item or payment file.
    Without parameters, loads the first retailer over its whole drop span.
    """
    banner, start, end = default_scope(spark, root, banner, start, end)
    require_drops(spark, root, banner, start, end)
    items, payments, products = range_inputs(spark, root, banner, start, end, zone)
    return build_staged_rows(items, payments, products, RANGE_SCOPE)


def load_row_count(
    spark: SparkSession, root: str, banner: str | None = None, start=None, end=None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """One row: the retailer and the number of staged rows its range load produces."""
    banner, start, end = default_scope(spark, root, banner, start, end)
    staged = build_staged_sales(spark, root, banner, start, end, zone)
    return staged.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(banner).alias("banner"), "rows")


def dimension_maps(spark: SparkSession, root: str, banner: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Product and shop maps, restricted to one retailer when given."""
    product_map = read_table(spark, root, "product_map")
    shop_map = read_table(spark, root, "shop_map")
    if banner is not None:
        product_map = product_map.where(F.col("banner_code") == banner)
        shop_map = shop_map.where(F.col("banner_id") == banner)
    return product_map, shop_map


def enrich_paid_rows(
    paid_staged: DataFrame, product_map: DataFrame, shop_map: DataFrame, promotions: DataFrame, scope, lineage=False
) -> DataFrame:
    """Final rows of paid staged rows (see :func:`build_final_rows`)."""
    return build_final_rows(paid_staged, product_map, shop_map, promotions, scope, lineage)


def build_final_sales(
    spark: SparkSession, root: str, banner: str | None = None, start=None, end=None, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Final rows of one retailer's range load, whatever their trade day."""
    banner, start, end = default_scope(spark, root, banner, start, end)
    staged = build_staged_sales(spark, root, banner, start, end, zone).where(F.col("is_useful") == 1)
    product_map, shop_map = dimension_maps(spark, root, banner)
    promotions = promotions_of_drop(spark, root, banner, end, False, zone)
    return enrich_paid_rows(staged, product_map, shop_map, promotions, RANGE_SCOPE)


def daily_inputs(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE):
    """Cleaned items, payments and products of every retailer and drop."""
    items = item_ops.clean_sale_items(decoded(spark, root, "items"), zone)
    payments = payment_ops.clean_payments(decoded(spark, root, "payments"))
    products = product_ops.clean_products(decoded(spark, root, "products"))
    return items, payments, products


def all_promotions(spark: SparkSession, root: str, include_item_total: bool = False, zone: str = DEFAULT_ZONE):
    """Normalised promotions of every retailer and drop."""
    return promo_ops.normalize_promotions(decoded(spark, root, "promotions"), include_item_total, zone)


def daily_staged_sales(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every retailer's every drop staged as its own daily load, with item lineage."""
    items, payments, products = daily_inputs(spark, root, zone)
    return build_staged_rows(items, payments, products, DAILY_SCOPE, lineage=True)


def daily_final_sales(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every paid staged row of the daily history, enriched from its own drop."""
    paid = daily_staged_sales(spark, root, zone).where(F.col("is_useful") == 1)
    product_map, shop_map = dimension_maps(spark, root)
    promotions = all_promotions(spark, root, False, zone)
    return enrich_paid_rows(paid, product_map, shop_map, promotions, DAILY_SCOPE, lineage=True)
