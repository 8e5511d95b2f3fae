"""Reports on goods: master history, suggested product codes, prices across retailers, goods bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import SUM_MONEY_TYPE, SUM_QUANTITY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import products as product_ops
from tillwright.operators.name_match import best_matches
from tillwright.plans.feeds import clean_payments, clean_sale_items, decoded
from tillwright.plans.lines import unmapped_goods_report
from tillwright.plans.warehouse import shared_folder
from tillwright.sources.line_tables import read_table

# Goods of a larger basket are paired block by block, so that no task gets all pairs of a basket.
BASKET_BLOCK = 500


def product_master_history(spark: SparkSession, root: str) -> DataFrame:
    """When each good had which barcode, name and price, from the daily product-master snapshots."""
    return product_ops.product_master_history(product_ops.product_records(decoded(spark, root, "products")))


def paid_items(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Accepted sale lines with a tender in their own drop, each once."""
    paid = clean_payments(spark, root).select("banner", "drop_day", F.col("flow_no_m").alias("flow_no"))
    return clean_sale_items(spark, root, zone).join(paid, ["banner", "drop_day", "flow_no"], "left_semi")


def suggest_product_codes(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Product codes for sold goods that have none, from mapped goods with the same barcode or the most similar name.

    A shared barcode scores 1. All product codes that reach a good's highest score are listed.
    """
    shared_folder(spark)
    unmapped = unmapped_goods_report(spark, root, zone).select("banner", "good_code", "amount").checkpoint()
    master = (
        decoded(spark, root, "products").transform(product_ops.product_records)
        .select("banner", F.col("dim_product_code").alias("good_code"), "bar_code", "name").distinct().checkpoint()
    )
    mapped = read_table(spark, root, "product_map").where("product_code IS NOT NULL").select(
        F.col("banner_code").alias("banner"), F.col("gid").alias("good_code"), "product_code"
    )
    goods = unmapped.select("banner", "good_code").join(master, ["banner", "good_code"])
    codes = mapped.join(master, ["banner", "good_code"]).select("product_code", "bar_code", "name").distinct()
    by_code = goods.select("banner", "good_code", "bar_code").distinct().join(codes.select("product_code", "bar_code").distinct(), "bar_code")
    similar = best_matches(goods.select("name"), codes.select("name"))
    by_name = (
        goods.select("banner", "good_code", "name").distinct()
        .join(similar, "name")
        .join(codes.select("product_code", F.col("name").alias("other")).distinct(), "other")
    )
    good = ["banner", "good_code"]
    found = by_name.select(*good, "product_code", "score").unionByName(by_code.select(*good, "product_code", F.lit(1.0).alias("score")))
    best = found.groupBy(*good).agg(F.max("score").alias("score"))
    return found.join(best, [*good, "score"]).distinct().join(unmapped, good).select(*good, "product_code", "score", "amount")


def compare_retailer_prices(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Average price of each canonical product and trade day at the retailers that sold it, if there are several.

    Lines are summed per good before they meet the map. ``price_ratio`` compares with the lowest price.
    """
    sold = paid_items(spark, root, zone).where("quantity > 0").groupBy("banner", "good_code", "day").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )
    codes = read_table(spark, root, "product_map").where("product_code IS NOT NULL").select(
        F.col("banner_code").alias("banner"), F.col("gid").alias("good_code"), "product_code"
    ).distinct()
    priced = sold.join(codes, ["banner", "good_code"]).groupBy("product_code", "day", "banner").agg(
        F.sum("quantity").cast(SUM_QUANTITY_TYPE).alias("quantity"), F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount")
    ).withColumn("unit_price", F.col("amount").cast("double") / F.col("quantity").cast("double"))
    retailers = Window.partitionBy("product_code", "day")  # At most a row for each retailer.
    lowest = F.min("unit_price").over(retailers)
    return priced.select(
        "*", F.when(lowest != 0, F.col("unit_price") / lowest).alias("price_ratio"), F.count(F.lit(1)).over(retailers).alias("sellers")
    ).where("sellers > 1").drop("sellers")


def pairs_in_baskets(goods: DataFrame, basket: list[str], by: str) -> DataFrame:
    """How many baskets hold both of two goods: ``(by, good_a, good_b, baskets)``, for pairs in at least two.

    ``goods`` holds each good of a basket once, as ``good_code``. Only goods in two
    baskets are paired. A large basket's goods are dealt into blocks, and each
    pair of blocks is a join key of its own.
    """
    baskets_of = goods.groupBy(by, "good_code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    often = goods.join(baskets_of, [by, "good_code"], "left_semi")
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*basket)) / BASKET_BLOCK).cast("int")
    dealt = often.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("good_code"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(*basket, F.col("good_code").alias("good_a"), F.col("block").alias("block_a"), every.alias("block_b"))
    right = dealt.select(*basket, F.col("good_code").alias("good_b"), F.col("block").alias("block_b"), every.alias("block_a"))
    pairs = left.join(right, [*basket, "block_a", "block_b"]).where("good_a < good_b")
    return pairs.groupBy(by, "good_a", "good_b").agg(F.count(F.lit(1)).alias("baskets")).where("baskets > 1")


def goods_bought_together(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Pairs of a retailer's goods found in at least two paid receipts, and how much more often than by chance."""
    shared_folder(spark)
    basket = ["banner", "drop_day", "flow_no"]
    goods = paid_items(spark, root, zone).select(*basket, "good_code").distinct().checkpoint()
    per_good = goods.groupBy("banner", "good_code").agg(F.count(F.lit(1)).alias("n"))
    all_baskets = goods.select(*basket).distinct().groupBy("banner").agg(F.count(F.lit(1)).alias("all_baskets"))
    of = lambda side: per_good.select("banner", F.col("good_code").alias(f"good_{side}"), F.col("n").alias(f"baskets_{side}"))
    lift = F.col("baskets").cast("double") * F.col("all_baskets") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        pairs_in_baskets(goods, basket, "banner")
        .join(of("a"), ["banner", "good_a"]).join(of("b"), ["banner", "good_b"]).join(all_baskets, "banner")
        .select("banner", "good_a", "good_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))
    )
