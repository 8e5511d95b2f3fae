"""Promotion jobs over every retailer's drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import promotion_analysis as analysis
from tillwright.operators import promotions as promo_ops
from tillwright.plans.feeds import decoded
from tillwright.sources.decode import drop_day_date
from tillwright.sources.line_tables import read_feed_lines


def route_promotion_files(spark: SparkSession, root: str) -> DataFrame:
    """Layout of every promotion drop file and its count of non-empty lines."""
    return promo_ops.route_promotion_files(read_feed_lines(spark, root, "promotions"))


def promotion_windows(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Start and end instants of every routed promotion line."""
    return promo_ops.promotion_windows(decoded(spark, root, "promotions"), zone)


def normalize_promotions(
    spark: SparkSession, root: str, include_item_total: bool = False, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """All promotion layouts of every drop merged into one table."""
    return promo_ops.normalize_promotions(decoded(spark, root, "promotions"), include_item_total, zone)


def promotions_item_total(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per-product spend promotions, which the daily load leaves out by default."""
    return normalize_promotions(spark, root, True, zone).where(
        promo_ops.layout_of() == "item_total"
    )


def promotion_overlap_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Overlapping promotion pairs per good and shop of each snapshot."""
    return analysis.promotion_overlap_report(normalize_promotions(spark, root, False, zone))


def merge_promotion_windows(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Maximal promoted intervals per good and shop of each snapshot."""
    return analysis.merge_promotion_windows(normalize_promotions(spark, root, False, zone))


def snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Every ``(banner, drop_day)`` that holds promotion lines."""
    return (
        read_feed_lines(spark, root, "promotions")
        .select("banner", drop_day_date(F.col("drop_day")).alias("drop_day"))
        .distinct()
    )


def promotion_snapshot_changes(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Promotions added, removed or changed in count between consecutive snapshots."""
    return analysis.promotion_snapshot_changes(normalize_promotions(spark, root, False, zone), snapshot_days(spark, root))


def active_promotions_at(spark: SparkSession, root: str, at: str | None = None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Promotions in force at local time ``at`` from each retailer's latest snapshot.

    Without ``at``, uses noon of the latest promotion drop day.
    """
    if at is None:
        latest = read_feed_lines(spark, root, "promotions").agg(F.max("drop_day")).collect()[0][0]
        at = f"{latest[:4]}-{latest[4:6]}-{latest[6:8]} 12:00:00"
    return analysis.active_promotions_at(
        normalize_promotions(spark, root, False, zone), snapshot_days(spark, root), at, zone
    )


# DuckDB SQL over the promotion line table (view ``promo_lines``), stating what
# route_promotion_files returns: the first layout marker in the file name, and
# the file's count of lines holding at least one byte.
PROMOTION_FILE_ROUTES_SQL = """
SELECT banner, CAST(strptime(drop_day, '%Y%m%d') AS DATE) AS drop_day, file_name,
       CASE WHEN contains(file_name, '进价') THEN 'price'
            WHEN contains(file_name, '组合优惠') THEN 'combo'
            WHEN contains(file_name, '商品总额') THEN 'item_total'
            WHEN contains(file_name, '全场总额') THEN 'storewide'
            WHEN contains(file_name, '等级优惠') THEN 'tier' END AS layout,
       count(*) FILTER (WHERE octet_length(line) > 0) AS lines
FROM promo_lines GROUP BY banner, drop_day, file_name
"""
