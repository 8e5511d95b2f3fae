"""Paid sale lines counted once, and the sales reports built on them.

The staged and final tables repeat a line once per tender, barcode, map row
and promotion. Reports need each line once, so :func:`paid_line_frame` never
builds the repeated rows: it joins every line to *counts* instead —

* tenders per ``(banner, drop_day, receipt)``, aggregated map-side before the
  shuffle, so the join is 1:1 and an inner join keeps exactly the paid lines;
* barcodes per ``(banner, drop_day, good)``, likewise 1:1;
* merged promotion intervals per ``(banner, drop_day, good, shop)``, which are
  disjoint, so a line matches at most one and the left join cannot repeat it.

``staged_rows`` (tenders x barcodes) equals the line's number of paid staged
rows and ``promoted`` whether any of its final rows carries a promotion.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import SUM_MONEY_TYPE, SUM_QUANTITY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators.promotion_analysis import count_promotions_in_force, merge_promotion_windows
from tillwright.plans.sales import all_promotions, daily_final_sales, daily_inputs, daily_staged_sales, dimension_maps
from tillwright.sources.line_tables import read_table

LINE_KEY = ["banner", "drop_day", "file_name", "line_no"]

PAID_LINE_COLUMNS = [
    *LINE_KEY,
    "flow_no",
    "retailer_shop_code",
    "good_code",
    "trade_date_time",
    "quantity",
    "price",
    "amount",
    "day",
    "staged_rows",
    "promoted",
]


def paid_line_frame(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid lines once, keeping ``trade_date_timestamp`` for later interval joins."""
    items, payments, products = daily_inputs(spark, root, zone)
    tenders = payments.groupBy("banner", "drop_day", F.col("flow_no_m").alias("flow_no")).agg(
        F.count(F.lit(1)).alias("tenders")
    )
    barcodes = products.groupBy("banner", "drop_day", F.col("dim_product_code").alias("good_code")).agg(
        F.count(F.lit(1)).alias("barcodes")
    )
    windows = merge_promotion_windows(all_promotions(spark, root, False, zone)).select(
        F.col("banner").alias("w_banner"),
        F.col("drop_day").alias("w_drop_day"),
        F.col("promotion_good_id").alias("w_good"),
        F.col("promotion_shop_id").alias("w_shop"),
        "window_start",
        "window_end",
    )
    paid = items.join(tenders, ["banner", "drop_day", "flow_no"], "inner").join(
        barcodes, ["banner", "drop_day", "good_code"], "left"
    )
    cond = (
        (paid["banner"] == windows["w_banner"])
        & (paid["drop_day"] == windows["w_drop_day"])
        & (paid["good_code"] == windows["w_good"])
        & (paid["retailer_shop_code"] == windows["w_shop"])
        & (paid["trade_date_timestamp"] >= windows["window_start"])
        & (paid["trade_date_timestamp"] <= windows["window_end"])
    )
    flagged = paid.join(windows, cond, "left")
    return flagged.select(
        *LINE_KEY,
        "flow_no",
        "retailer_shop_code",
        "good_code",
        "trade_date_time",
        "trade_date_timestamp",
        "quantity",
        "price",
        "amount",
        "day",
        (F.col("tenders") * F.coalesce(F.col("barcodes"), F.lit(1))).alias("staged_rows"),
        F.when(F.col("window_start").isNotNull(), 1).otherwise(0).alias("promoted"),
    )


def paid_lines_once(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each paid, accepted sale line exactly once, with its repetition count and promotion flag."""
    return paid_line_frame(spark, root, zone).select(*PAID_LINE_COLUMNS)


def _sum_qty(c: str = "quantity"):
    return F.sum(c).cast(SUM_QUANTITY_TYPE)


def _sum_amt(c: str = "amount"):
    return F.sum(c).cast(SUM_MONEY_TYPE)


def daily_shop_sales(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Lines, receipts, quantity and amount per retailer shop and trade day."""
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "retailer_shop_code", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("flow_no").alias("receipts"),
            _sum_qty().alias("quantity"),
            _sum_amt().alias("amount"),
        )
    )


def promotion_share_by_day(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Share of paid sales sold under a promotion, per retailer and trade day."""
    promoted = F.col("promoted") == 1
    agg = (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _sum_amt().alias("amount"),
            F.count(F.when(promoted, 1)).alias("promoted_lines"),
            F.coalesce(_sum_amt_when(promoted), F.lit(0).cast(SUM_MONEY_TYPE)).alias("promoted_amount"),
        )
    )
    share = F.when(F.col("amount") != 0, F.col("promoted_amount").cast("double") / F.col("amount").cast("double"))
    return agg.withColumn("promoted_share", share)


def _sum_amt_when(test):
    return F.sum(F.when(test, F.col("amount"))).cast(SUM_MONEY_TYPE)


def _sum_qty_when(test):
    return F.sum(F.when(test, F.col("quantity"))).cast(SUM_QUANTITY_TYPE)


def receipt_baskets(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Basket summary of every paid receipt in its drop."""
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "drop_day", "flow_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("good_code").alias("goods"),
            _sum_qty().alias("quantity"),
            _sum_amt().alias("amount"),
            F.min("trade_date_time").alias("first_time"),
        )
    )


def good_daily_sales(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid sales per retailer good and trade day."""
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "good_code", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("flow_no").alias("receipts"),
            _sum_qty().alias("quantity"),
            _sum_amt().alias("amount"),
        )
    )


def promotion_effect_by_good(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Promoted versus regular paid sales per retailer good."""
    promoted = F.col("promoted") == 1
    regular = F.col("promoted") == 0
    zero_q = F.lit(0).cast(SUM_QUANTITY_TYPE)
    zero_a = F.lit(0).cast(SUM_MONEY_TYPE)
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "good_code")
        .agg(
            F.count(F.when(promoted, 1)).alias("promoted_lines"),
            F.coalesce(_sum_qty_when(promoted), zero_q).alias("promoted_quantity"),
            F.coalesce(_sum_amt_when(promoted), zero_a).alias("promoted_amount"),
            F.count(F.when(regular, 1)).alias("regular_lines"),
            F.coalesce(_sum_qty_when(regular), zero_q).alias("regular_quantity"),
            F.coalesce(_sum_amt_when(regular), zero_a).alias("regular_amount"),
        )
    )


def hourly_traffic(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid receipts and lines per retailer shop, trade day and hour of day."""
    return (
        paid_lines_once(spark, root, zone)
        .withColumn("hour", F.substring("trade_date_time", 12, 2).cast("int"))
        .groupBy("banner", "retailer_shop_code", "day", "hour")
        .agg(F.count_distinct("flow_no").alias("receipts"), F.count(F.lit(1)).alias("lines"))
    )


def top_goods_by_shop(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, k: int = 10) -> DataFrame:
    """The ``k`` goods with the highest paid amount in each retailer shop.

    Amounts are summed per good first (partial aggregation), so the ranking
    window sees one row per good of a shop, however many lines the shop sold.
    """
    per_good = (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "retailer_shop_code", "good_code")
        .agg(_sum_amt().alias("amount"))
    )
    rank = F.row_number().over(
        Window.partitionBy("banner", "retailer_shop_code").orderBy(F.col("amount").desc(), F.col("good_code").asc())
    )
    return (
        per_good.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("banner", "retailer_shop_code", "rank", "good_code", "amount")
    )


def canonical_shop_daily_sales(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid sales per canonical shop and trade day, across retailers."""
    shops = (
        read_table(spark, root, "shop_map")
        .where(F.col("shop_code").isNotNull())
        .select(F.col("banner_id").alias("banner"), F.col("banner_shop_code").alias("retailer_shop_code"), "shop_code")
        .distinct()
    )
    lines = paid_lines_once(spark, root, zone).select("banner", "retailer_shop_code", "day", "amount")
    return (
        lines.join(shops, ["banner", "retailer_shop_code"], "left")
        .groupBy("shop_code", "day")
        .agg(
            F.count_distinct("banner").alias("banners"),
            F.count(F.lit(1)).alias("lines"),
            _sum_amt().alias("amount"),
        )
    )


def line_repetitions(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every accepted sale line once, with the number of staged and final rows it has.

    Each join partner is counted per key before it meets the lines, so no join
    repeats a line: ``(banner, day, amount, paid, staged_rows, barcoded_rows,
    final_rows, product_rows, shop_rows, promoted_rows)``. The last three count
    the final rows that found a product code, a shop code and a promotion.
    """
    items, payments, products = daily_inputs(spark, root, zone)
    product_map, shop_map = dimension_maps(spark, root)
    rows = F.count(F.lit(1))
    drop = ["banner", "drop_day"]
    tenders = payments.groupBy(*drop, F.col("flow_no_m").alias("flow_no")).agg(rows.alias("tenders"))
    barcodes = products.groupBy(*drop, F.col("dim_product_code").alias("good_code")).agg(
        rows.alias("barcodes"), F.count("bar_code").alias("known_barcodes")
    )
    codes = product_map.groupBy(F.col("banner_code").alias("banner"), F.col("gid").alias("good_code")).agg(
        rows.alias("products"), F.count("product_code").alias("known_products")
    )
    shops = shop_map.groupBy(F.col("banner_id").alias("banner"), F.col("banner_shop_code").alias("retailer_shop_code")).agg(
        rows.alias("shops"), F.count("shop_code").alias("known_shops")
    )
    promotions = count_promotions_in_force(all_promotions(spark, root, False, zone)).withColumnsRenamed(
        {"promotion_good_id": "good_code", "promotion_shop_id": "retailer_shop_code"}
    )
    lines, spans = items.alias("l"), promotions.alias("p")
    same = [F.col(f"l.{c}") == F.col(f"p.{c}") for c in (*drop, "good_code", "retailer_shop_code")]
    in_force = F.col("trade_date_timestamp").between(F.col("span_start"), F.col("span_end"))
    counted = (
        lines.join(spans, reduce(and_, same, in_force), "left").select("l.*", "promotions", "typed")
        .join(tenders, [*drop, "flow_no"], "left")
        .join(barcodes, [*drop, "good_code"], "left")
        .join(codes, ["banner", "good_code"], "left")
        .join(shops, ["banner", "retailer_shop_code"], "left")
    )
    # A left join keeps a line without partners as one row.
    times = lambda *counts: " * ".join(f"coalesce({c}, {0 if c.startswith(('known', 'typed')) else 1})" for c in counts)
    final = lambda *counts: f"if(tenders IS NULL, 0, {times('tenders', 'barcodes', *counts)})"
    return counted.selectExpr(
        "banner",
        "day",
        "amount",
        "tenders IS NOT NULL AS paid",
        f"{times('tenders', 'barcodes')} AS staged_rows",
        f"{times('tenders', 'known_barcodes')} AS barcoded_rows",
        f"{final('products', 'shops', 'promotions')} AS final_rows",
        f"{final('known_products', 'shops', 'promotions')} AS product_rows",
        f"{final('products', 'known_shops', 'promotions')} AS shop_rows",
        f"{final('products', 'shops', 'typed')} AS promoted_rows",
    )


def tender_overcount_audit(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid amount over-counted by repeated staged and final rows, per retailer and day."""
    amount_of = lambda rows: F.sum(F.col("amount") * F.col(rows)).cast(SUM_MONEY_TYPE)
    return (
        line_repetitions(spark, root, zone)
        .where("paid")
        .groupBy("banner", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            _sum_amt().alias("line_amount"),
            amount_of("staged_rows").alias("staged_amount"),
            amount_of("final_rows").alias("final_amount"),
            F.count(F.when(F.col("staged_rows") > 1, 1)).alias("repeated_lines"),
        )
    )


def _unmapped(final: DataFrame, code: str, mapped: str) -> DataFrame:
    return (
        final.where(F.col(mapped).isNull())
        .groupBy("banner", code)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _sum_amt().alias("amount"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def unmapped_goods_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sold goods without a canonical product code, with the sales they affect."""
    return _unmapped(daily_final_sales(spark, root, zone), "good_code", "product_code")


def unmapped_shops_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Selling shops without a canonical shop code, with the sales they affect."""
    return _unmapped(daily_final_sales(spark, root, zone), "retailer_shop_code", "shop_code")


def join_coverage_report(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How many staged and final rows found each join partner, per retailer and day."""
    counts = ("barcoded_rows", "final_rows", "product_rows", "shop_rows", "promoted_rows")
    return (
        line_repetitions(spark, root, zone)
        .groupBy("banner", "day")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum(F.when(F.col("paid"), F.col("staged_rows")).otherwise(0)).alias("paid_rows"),
            *[F.sum(c).alias(c) for c in counts],
        )
    )


def reconcile_staged_final(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Check that every paid staged line reaches the final sales, per retailer and day.

    Both tables are first reduced to one row per line with its row count,
    then joined per line; the per-day totals follow from one aggregation.
    """
    staged = (
        daily_staged_sales(spark, root, zone)
        .where(F.col("is_useful") == 1)
        .groupBy(*LINE_KEY, "day")
        .agg(F.count(F.lit(1)).alias("staged_n"))
    )
    final = daily_final_sales(spark, root, zone).groupBy(*LINE_KEY, "day").agg(F.count(F.lit(1)).alias("final_n"))
    per_line = staged.join(final, [*LINE_KEY, "day"], "left")
    return per_line.groupBy("banner", "day").agg(
        F.count(F.lit(1)).alias("paid_lines"),
        F.count("final_n").alias("final_lines"),
        F.count(F.when(F.col("final_n").isNull(), 1)).alias("lost_lines"),
        (F.sum(F.coalesce("final_n", F.lit(0))) - F.sum("staged_n")).alias("extra_rows"),
    )


def promotion_match_audit(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid lines matched by two or more promotions of their drop at the time of sale."""
    lines = paid_line_frame(spark, root, zone).select(
        *LINE_KEY, "good_code", "retailer_shop_code", "trade_date_timestamp"
    )
    promos = all_promotions(spark, root, False, zone).select(
        F.col("banner").alias("p_banner"),
        F.col("drop_day").alias("p_drop_day"),
        "promotion_good_id",
        "promotion_shop_id",
        "promotion_start",
        "promotion_end",
        "promotion_type",
    )
    cond = (
        (lines["banner"] == promos["p_banner"])
        & (lines["drop_day"] == promos["p_drop_day"])
        & (lines["good_code"] == promos["promotion_good_id"])
        & (lines["retailer_shop_code"] == promos["promotion_shop_id"])
        & (lines["trade_date_timestamp"] >= promos["promotion_start"])
        & (lines["trade_date_timestamp"] <= promos["promotion_end"])
    )
    return (
        lines.join(promos, cond, "inner")
        .groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("matches"), F.array_sort(F.collect_set("promotion_type")).alias("types"))
        .where(F.col("matches") >= 2)
    )
