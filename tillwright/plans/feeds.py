"""Feed-level jobs: decoding, cleaning, quarantine and drop-quality audits.

Everything here is a narrow scan-and-project per line plus, for the audits,
one grouped aggregation keyed by file or day. Aggregations are partial on the
map side, so shuffles carry per-file counts, not lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import SUM_MONEY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import items as item_ops
from tillwright.operators import payments as payment_ops
from tillwright.operators import products as product_ops
from tillwright.operators import promotions as promo_ops
from tillwright.plans.scope import as_date, feed_lines
from tillwright.sources.decode import (
    LINEAGE,
    decode_lines,
    drop_day_date,
    enable_legacy_charsets,
    feed_files,
    scan_all_feeds,
    strip_carriage_return,
)
from tillwright.sources.decode import scan_drop_lines as _scan_drop_lines
from tillwright.sources.line_tables import FEEDS, read_table


def scan_drop_lines(spark: SparkSession, root: str, feed: str = "items") -> DataFrame:
    """Decoded lines of one feed with file lineage, across all retailers and drops."""
    return _scan_drop_lines(spark, root, feed)


def decoded(spark: SparkSession, root: str, feed: str, banner=None, start=None, end=None) -> DataFrame:
    """Decoded lines of a feed, optionally for one retailer and drop-day range."""
    return decode_lines(feed_lines(spark, root, feed, banner, as_date(start), as_date(end)), feed)


def clean_sale_items(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Typed sale lines of every retailer and drop."""
    return item_ops.clean_sale_items(decoded(spark, root, "items"), zone)


def quarantine_sale_items(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Item lines that cleaning rejects, with the first rule they fail."""
    return item_ops.quarantine_sale_items(decoded(spark, root, "items"), zone)


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Receipt tenders of every retailer and drop."""
    return payment_ops.clean_payments(decoded(spark, root, "payments"))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """Good code and barcode of every product-master snapshot."""
    return product_ops.clean_products(decoded(spark, root, "products"))


def quarantine_payment_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Payment and product-master lines their cleaners reject, with the reason."""
    pay = payment_ops.quarantine_payments(decoded(spark, root, "payments"))
    prod = product_ops.quarantine_products(decoded(spark, root, "products"))
    return pay.select(F.lit("payments").alias("feed"), "*").unionByName(
        prod.select(F.lit("products").alias("feed"), "*")
    )


def normalize_fractional_times(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Whole-second text and epoch milliseconds of ``.fff`` sale times."""
    return item_ops.normalize_fractional_times(decoded(spark, root, "items"), zone)


def returns_by_shop_day(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return lines (negative quantity) per retailer shop and trade day."""
    return item_ops.returns_by_shop_day(decoded(spark, root, "items"), zone)


def pay_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Tenders and receipts by pay type per retailer and drop day."""
    return payment_ops.pay_type_mix(clean_payments(spark, root))


def reconcile_tender_amounts(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipts whose tenders don't add up to their accepted sale lines."""
    tenders = payment_ops.tender_amounts(decoded(spark, root, "payments"))
    return payment_ops.reconcile_tender_amounts(clean_sale_items(spark, root, zone), tenders)


def product_barcode_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Goods with several barcodes in a snapshot or a barcode set that changed."""
    return product_ops.product_barcode_conflicts(clean_products(spark, root))


def receipt_number_collisions(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipt numbers shared by lines of different shops, trade days or drops."""
    return (
        clean_sale_items(spark, root, zone)
        .groupBy("banner", "flow_no")
        .agg(
            F.count_distinct("retailer_shop_code").alias("shops"),
            F.count_distinct("day").alias("days"),
            F.count_distinct("drop_day").alias("drops"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where((F.col("shops") > 1) | (F.col("days") > 1) | (F.col("drops") > 1))
    )


def unpaid_receipts(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Receipts with sale lines but no tender in their own drop.

    The anti join and the earliest tender drop both work on payments
    pre-aggregated to one row per receipt and drop, so the shuffle carries
    receipts rather than tenders.
    """
    receipts = (
        clean_sale_items(spark, root, zone)
        .groupBy("banner", "drop_day", "flow_no")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount"))
    )
    tenders = (
        clean_payments(spark, root)
        .select("banner", "drop_day", F.col("flow_no_m").alias("flow_no"))
        .distinct()
    )
    first_tender = tenders.groupBy("banner", "flow_no").agg(F.min("drop_day").alias("paid_drop"))
    unpaid = receipts.join(tenders, ["banner", "drop_day", "flow_no"], "left_anti")
    return unpaid.join(first_tender, ["banner", "flow_no"], "left").select(
        "banner",
        "drop_day",
        "flow_no",
        "lines",
        "amount",
        F.col("paid_drop").isNotNull().alias("paid_elsewhere"),
        "paid_drop",
    )


def late_lines_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accepted sale lines whose trade day differs from their drop day."""
    return (
        clean_sale_items(spark, root, zone)
        .where(F.col("day") != F.col("drop_day"))
        .groupBy("banner", "drop_day", "day")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount"))
        .withColumn("days_late", F.datediff("drop_day", "day"))
    )


def _judged_with_blanks(spark: SparkSession, root: str, feed: str, zone: str) -> DataFrame:
    """Every row of a feed's files with ``blank`` and ``accepted`` flags, in one pass."""
    enable_legacy_charsets(spark)
    raw = feed_files(feed_lines(spark, root, feed), feed).select(
        "banner",
        drop_day_date(F.col("drop_day")).alias("drop_day"),
        "file_name",
        "line_no",
        strip_carriage_return("line").alias("body"),
    )
    lines = raw.select(*LINEAGE, (F.length("body") == 0).alias("blank"), F.decode("body", "GBK").alias("text"))
    judge = {
        "items": lambda d: item_ops.judged_items(d, zone),
        "payments": payment_ops.judged_payments,
        "products": product_ops.judged_products,
    }[feed]
    return judge(lines).select(
        *LINEAGE, "blank", (~F.col("blank") & F.col("reject_reason").isNull()).alias("accepted")
    )


def feed_quality_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Raw, blank, accepted and rejected line counts per file of the three line feeds."""
    parts = []
    for feed in ("items", "payments", "products"):
        judged = _judged_with_blanks(spark, root, feed, zone)
        parts.append(
            judged.groupBy("banner", "drop_day", "file_name")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
                F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
            )
            .select(
                F.lit(feed).alias("feed"),
                "banner",
                "drop_day",
                "file_name",
                "lines",
                "blank_lines",
                "accepted",
                (F.col("lines") - F.col("blank_lines") - F.col("accepted")).alias("rejected"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines repeated within one drop file, for every feed.

    Two phases keep long texts out of the big shuffle: lines are first
    counted per file by a 64-bit hash and length of their text, which finds
    the few candidate repeats; only lines of candidate (file, hash) groups are
    then grouped by their exact text, so hash collisions cannot merge
    different lines.
    """
    file_key = ["feed", "banner", "drop_day", "file_name"]
    lines = scan_all_feeds(spark, root).withColumn("h", F.xxhash64("text")).withColumn("n", F.length("text"))
    candidates = (
        lines.groupBy(*file_key, "h", "n").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).drop("c")
    )
    return (
        lines.join(candidates, [*file_key, "h", "n"], "left_semi")
        .groupBy(*file_key, "text")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def unreadable_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Files whose lines hold bytes that are not valid GBK (decoded to U+FFFD)."""
    return (
        scan_all_feeds(spark, root)
        .where(F.col("text").contains("�"))
        .groupBy("feed", "banner", "drop_day", "file_name")
        .agg(F.count(F.lit(1)).alias("damaged_lines"), F.min("line_no").alias("first_line_no"))
    )


def quarantine_promotions(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Routed promotion lines that normalisation rejects, with the first rule they fail."""
    return promo_ops.quarantine_promotions(decoded(spark, root, "promotions"), zone)


def reject_reasons_by_day(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rejected lines and files per retailer, drop day, feed and reason."""
    items = quarantine_sale_items(spark, root, zone).select(F.lit("items").alias("feed"), *LINEAGE, "reason")
    others = quarantine_payment_product_lines(spark, root).select("feed", *LINEAGE, "reason")
    promos = quarantine_promotions(spark, root, zone).select(F.lit("promotions").alias("feed"), *LINEAGE, "reason")
    return (
        items.unionByName(others)
        .unionByName(promos)
        .groupBy("banner", "drop_day", "feed", "reason")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files"))
    )


# A feed's norm is the mean of so many earlier drops, of which it needs at least so many.
NORM_DROPS, LEAST_NORM_DROPS = 7, 3


def reject_rate_alerts(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Share of rejected lines of each retailer's feed and drop, against its recent norm.

    Headers count as neither accepted nor rejected. ``alert`` is true when the
    share exceeds the mean of the drops before it by more than 0.01 and by more
    than three standard deviations.
    """
    accepted = {
        "items": clean_sale_items(spark, root, zone),
        "payments": clean_payments(spark, root),
        "products": clean_products(spark, root),
        "promotions": promo_ops.normalize_promotions(decoded(spark, root, "promotions"), True, zone),
    }
    counts = [
        rows.groupBy("banner", F.lit(feed).alias("feed"), "drop_day").agg(F.count(F.lit(1)).alias("lines"), F.lit(0).cast("long").alias("rejected"))
        for feed, rows in accepted.items()
    ]
    rejected = reject_reasons_by_day(spark, root, zone).where("reason <> 'header'")
    counts.append(rejected.select("banner", "feed", "drop_day", "lines", F.col("lines").alias("rejected")))
    drops = (
        reduce(DataFrame.unionByName, counts).groupBy("banner", "feed", "drop_day")
        .agg(F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected"))
        .withColumn("share", F.col("rejected") / F.col("lines"))
    )
    before = Window.partitionBy("banner", "feed").orderBy("drop_day").rowsBetween(-NORM_DROPS, -1)
    known = F.count("share").over(before) >= LEAST_NORM_DROPS
    above = F.col("share") - F.col("norm")
    return (
        drops.withColumns({"norm": F.when(known, F.avg("share").over(before)), "spread": F.stddev_samp("share").over(before)})
        .withColumn("alert", F.coalesce((above > 0.01) & (above > 3 * F.col("spread")), F.lit(False)))
        .drop("spread")
    )


def drop_completeness_check(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Whether each retailer's drop of each day in ``[start, end]`` holds each feed.

    The retailer-day-feed grid is generated per retailer with ``sequence`` and
    ``explode`` (no cross join) and left-joined to per-day file counts.
    Defaults cover the whole span of sale-item drops.
    """
    items = feed_lines(spark, root, "items")
    span = items.agg(F.min("drop_day").alias("a"), F.max("drop_day").alias("b")).collect()[0]
    start = as_date(start) or as_date(span["a"])
    end = as_date(end) or as_date(span["b"])
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    grid = (
        items.select("banner")
        .distinct()
        .select("banner", F.explode(days).alias("drop_day"))
        .select("banner", "drop_day", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    )
    counts = []
    for feed in FEEDS:
        lines = feed_files(feed_lines(spark, root, feed, None, start, end), feed)
        if feed == "promotions":
            lines = lines.where(promo_ops.layout_of().isNotNull())
        counts.append(
            lines.groupBy("banner", drop_day_date(F.col("drop_day")).alias("drop_day"))
            .agg(F.count_distinct("file_name").alias("files"))
            .withColumn("feed", F.lit(feed))
        )
    files = reduce(DataFrame.unionByName, counts)
    return grid.join(files, ["banner", "drop_day", "feed"], "left").select(
        "banner",
        "drop_day",
        "feed",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        (F.coalesce("files", F.lit(0)) > 0).alias("present"),
    )


def dimension_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Join keys matching several rows in the product or shop map."""
    pm = (
        read_table(spark, root, "product_map")
        .groupBy(F.col("banner_code").alias("owner"), F.col("gid").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("product_code").alias("targets"))
        .select(F.lit("product_map").alias("dimension"), "owner", "code", "rows", "targets")
    )
    sm = (
        read_table(spark, root, "shop_map")
        .groupBy(F.col("banner_id").alias("owner"), F.col("banner_shop_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("shop_code").alias("targets"))
        .select(F.lit("shop_map").alias("dimension"), "owner", "code", "rows", "targets")
    )
    return pm.unionByName(sm).where(F.col("rows") > 1)


# DuckDB SQL over the map tables (views ``product_map`` and ``shop_map``),
# stating what dimension_duplicate_keys returns; tests compare the two.
DIMENSION_DUPLICATE_KEYS_SQL = """
SELECT 'product_map' AS dimension, banner_code AS owner, gid AS code,
       count(*) AS rows, count(DISTINCT product_code) AS targets
FROM product_map GROUP BY banner_code, gid HAVING count(*) > 1
UNION ALL
SELECT 'shop_map' AS dimension, banner_id AS owner, banner_shop_code AS code,
       count(*) AS rows, count(DISTINCT shop_code) AS targets
FROM shop_map GROUP BY banner_id, banner_shop_code HAVING count(*) > 1
"""
