"""Joins that turn sale lines into staged and final sales rows.

All joins are left outer and none deduplicates its right side: a receipt
with two tenders gives two staged rows, each carrying the line's full amount,
and overlapping promotions repeat a final row. That repetition is what the
staged and final tables hold; :mod:`tillwright.plans.lines` undoes it for
reporting.

``scope`` names the columns both sides must also agree on. A single-retailer
load scopes by ``banner``; the daily history scopes by ``(banner, drop_day)``
so every drop only meets its own payments, products and promotions, and the
retailer and drop become part of the join key, spreading the shuffle.

Join strategy is left to the planner: dimension sides are broadcast when
their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
adaptive execution re-plans on runtime sizes); otherwise they shuffle on the
join keys, with adaptive skew splitting for hot goods or shops.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import trim_sql

STAGED_COLUMNS = [
    "bar_code",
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
    "pay_type",
    "is_useful",
    "day",
    "banner",
]

FINAL_COLUMNS = [
    "product_code",
    "bar_code",
    "flow_no",
    "banner_code",
    "shop_code",
    "retailer_shop_code",
    "good_code",
    "trade_date_time",
    "card_code",
    "quantity",
    "price",
    "amount",
    "pay_type",
    "promotion",
    "promotion_code",
    "promotion_type",
    "day",
    "banner",
]

ITEM_LINEAGE = ["drop_day", "file_name", "line_no"]


def _scoped(left: DataFrame, right: DataFrame, scope: Sequence[str], prefix: str) -> tuple[DataFrame, Column]:
    """Rename ``right``'s scope columns and build the scope equality."""
    renamed = right
    cond = F.lit(True)
    for c in scope:
        renamed = renamed.withColumnRenamed(c, f"{prefix}{c}")
        cond = cond & (left[c] == renamed[f"{prefix}{c}"])
    return renamed, cond


def _drop_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def join_payments(items: DataFrame, payments: DataFrame, scope: Sequence[str] = ("banner",)) -> DataFrame:
    """Add ``pay_type`` and ``is_useful`` on ``flow_no = flow_no_m`` (left outer)."""
    right, cond = _scoped(items, payments.select(*scope, "flow_no_m", "pay_type", "is_useful"), scope, "_p_")
    joined = items.join(right, cond & (items["flow_no"] == right["flow_no_m"]), "left")
    return _drop_prefixed(joined, "_p_").drop("flow_no_m")


def join_barcodes(items: DataFrame, products: DataFrame, scope: Sequence[str] = ("banner",)) -> DataFrame:
    """Add ``bar_code`` on ``good_code = dim_product_code`` (left outer)."""
    right, cond = _scoped(items, products.select(*scope, "dim_product_code", "bar_code"), scope, "_b_")
    joined = items.join(right, cond & (items["good_code"] == right["dim_product_code"]), "left")
    return _drop_prefixed(joined, "_b_").drop("dim_product_code")


def join_product_map(staged: DataFrame, product_map: DataFrame) -> DataFrame:
    """Add the canonical ``product_code`` on the retailer's ``gid = good_code``."""
    pm = product_map.select(
        F.col("banner_code").alias("_m_banner"), F.col("gid").alias("_m_gid"), F.col("product_code")
    )
    cond = (staged["banner"] == pm["_m_banner"]) & (staged["good_code"] == pm["_m_gid"])
    return staged.join(pm, cond, "left").drop("_m_banner", "_m_gid")


def join_shop_map(staged: DataFrame, shop_map: DataFrame) -> DataFrame:
    """Add the canonical ``shop_code`` on the retailer's ``banner_shop_code``."""
    sm = shop_map.select(
        F.col("banner_id").alias("_s_banner"),
        F.col("banner_shop_code").alias("_s_code"),
        F.col("shop_code"),
    )
    cond = (staged["banner"] == sm["_s_banner"]) & (staged["retailer_shop_code"] == sm["_s_code"])
    return staged.join(sm, cond, "left").drop("_s_banner", "_s_code")


def join_promotions(staged: DataFrame, promotions: DataFrame, scope: Sequence[str] = ("banner",)) -> DataFrame:
    """Point-in-interval join: same good and retailer shop, ``start <= ts <= end``.

    Equality on scope, good and shop makes this a hash or sort-merge join with
    the range test as a residual condition, never a nested loop.
    """
    promos = promotions.select(
        *scope, "promotion_good_id", "promotion_shop_id", "promotion_start", "promotion_end",
        "promotion_code", "promotion_type",
    )
    right, cond = _scoped(staged, promos, scope, "_r_")
    cond = (
        cond
        & (staged["good_code"] == right["promotion_good_id"])
        & (staged["retailer_shop_code"] == right["promotion_shop_id"])
        & (staged["trade_date_timestamp"] >= right["promotion_start"])
        & (staged["trade_date_timestamp"] <= right["promotion_end"])
    )
    joined = staged.join(right, cond, "left")
    return _drop_prefixed(joined, "_r_").drop(
        "promotion_good_id", "promotion_shop_id", "promotion_start", "promotion_end"
    )


def promotion_flag(promotion_type: str = "promotion_type") -> Column:
    """1 when the promotion type (a column name) is present and not blank, else 0."""
    return F.expr(f"CASE WHEN length({trim_sql(promotion_type)}) > 0 THEN 1 ELSE 0 END")


def build_staged_rows(
    items: DataFrame, payments: DataFrame, products: DataFrame, scope: Sequence[str], lineage: bool = False
) -> DataFrame:
    """Staged rows: sale lines with their tenders and barcodes (both left outer)."""
    joined = join_barcodes(join_payments(items, payments, scope), products, scope)
    extra = ITEM_LINEAGE if lineage else []
    return joined.select(*STAGED_COLUMNS, *extra)


def build_final_rows(
    paid_staged: DataFrame,
    product_map: DataFrame,
    shop_map: DataFrame,
    promotions: DataFrame,
    scope: Sequence[str],
    lineage: bool = False,
) -> DataFrame:
    """Final rows: paid staged rows with canonical product, shop and promotions."""
    enriched = join_promotions(join_shop_map(join_product_map(paid_staged, product_map), shop_map), promotions, scope)
    enriched = enriched.withColumn("promotion", promotion_flag("promotion_type"))
    extra = ITEM_LINEAGE if lineage else []
    return enriched.select(*FINAL_COLUMNS, *extra)
