"""Reports on shops: gross margin by trade day, and goods that a shop probably ran out of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions.money import QUANTITY_TYPE, SUM_MONEY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators.products import unit_costs
from tillwright.plans.feeds import decoded
from tillwright.plans.goods import paid_items
from tillwright.plans.warehouse import shared_folder

SHOP = ["banner", "retailer_shop_code"]

# A gap in a good's sales is reported if it had a smaller chance than this.
GAP_CHANCE = 0.01


def cost_periods(costs: DataFrame) -> DataFrame:
    """Periods ``[cost_from, cost_to)`` in which a good had one unit cost, open (null) before the first and after the last.

    ``costs`` holds one row per good and snapshot. A window holds the snapshots
    of one good; only changes of its cost start a period.
    """
    history = Window.partitionBy("banner", "good_code").orderBy("drop_day")
    changes = costs.withColumn("before", F.lag("unit_cost").over(history)).where("before IS NULL OR before <> unit_cost")
    return changes.select(
        "banner", "good_code", "unit_cost",
        F.when(F.col("before").isNotNull(), F.col("drop_day")).alias("cost_from"),
        F.lead("drop_day").over(history).alias("cost_to"),
    )


def gross_margin_by_shop_day(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Paid amount less the cost of the goods, per shop and trade day.

    A good costs what the latest product master up to the trade day says, or
    else the first one after it. Sales of goods without a known cost are summed
    apart. Lines are summed per good before they meet the costs.
    """
    sold = paid_items(spark, root, zone).groupBy(*SHOP, "day", "good_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount")
    )
    periods = cost_periods(unit_costs(decoded(spark, root, "products"))).alias("c")
    in_force = F.expr("(cost_from IS NULL OR day >= cost_from) AND (cost_to IS NULL OR day < cost_to)")
    same = (F.col("s.banner") == F.col("c.banner")) & (F.col("s.good_code") == F.col("c.good_code"))
    costed = sold.alias("s").join(periods, same & in_force, "left").select("s.*", "unit_cost")
    total = lambda value: F.coalesce(F.round(F.sum(value), 2), F.lit(0)).cast(SUM_MONEY_TYPE)
    known = F.col("unit_cost").isNotNull()
    return (
        costed.groupBy(*SHOP, "day")
        .agg(
            total(F.when(known, F.col("amount"))).alias("amount"),
            total(F.col("quantity").cast(QUANTITY_TYPE) * F.col("unit_cost")).alias("cost"),
            total(F.when(~known, F.col("amount"))).alias("uncosted_amount"),
        )
        .select(*SHOP, "day", "amount", "cost", (F.col("amount") - F.col("cost")).cast(SUM_MONEY_TYPE).alias("margin"), "uncosted_amount")
    )


def out_of_stock_suspects(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Runs of trading days on which a shop's good did not sell, though its usual sales make that very unlikely.

    ``chance`` is how likely all baskets with the good after its first would
    miss the gap, were they spread evenly over the shop's baskets since its first
    sale. ``lost_amount`` carries the good's usual sales over to the gap. Days are
    compared through running counts of baskets, so windows hold the trading days
    of one shop, or those on which one good sold there.
    """
    shared_folder(spark)
    basket = [*SHOP, "day", "drop_day", "flow_no"]
    held = paid_items(spark, root, zone).groupBy(*basket, "good_code").agg(F.sum("amount").alias("amount")).checkpoint()
    shop_days = Window.partitionBy(*SHOP).orderBy("day")
    whole = Window.partitionBy(*SHOP)
    trading = (
        held.select(*basket).distinct().groupBy(*SHOP, "day").agg(F.count(F.lit(1)).alias("baskets"))
        .select(
            *SHOP, "day",
            F.row_number().over(shop_days).alias("number"),
            F.sum("baskets").over(shop_days.rowsBetween(Window.unboundedPreceding, 0)).alias("until"),
            F.col("baskets"),
            F.lag("day").over(shop_days).alias("day_before"),
            F.lead("day").over(shop_days).alias("day_after"),
            F.max("day").over(whole).alias("shop_last"),
            F.count(F.lit(1)).over(whole).alias("shop_days"),
            F.sum("baskets").over(whole).alias("shop_baskets"),
        )
    )
    sold = held.groupBy(*SHOP, "good_code", "day").agg(F.count(F.lit(1)).alias("with_good"), F.sum("amount").alias("amount"))
    good = Window.partitionBy(*SHOP, "good_code")
    sales = good.orderBy("day")
    # The gap after each day of sale reaches to the day before the good's next sale, or to the shop's last trading day.
    after = lambda value, end: F.coalesce(F.lead(F.expr(value)).over(sales), F.expr(end))
    gaps = sold.join(trading, [*SHOP, "day"]).select(
        *SHOP, "good_code",
        F.col("day_after").alias("first_day"),
        after("day_before", "shop_last").alias("last_day"),
        (after("number - 1", "shop_days") - F.col("number")).alias("days"),
        (after("until - baskets", "shop_baskets") - F.col("until")).alias("missed"),
        (F.col("shop_baskets") - F.min(F.col("until") - F.col("baskets")).over(good)).alias("baskets"),
        F.sum("with_good").over(good).alias("with_good"),
        F.sum("amount").over(good).cast("double").alias("amount"),
    ).where("days > 0")
    others = F.col("baskets") - F.col("missed")
    return gaps.select(
        *SHOP, "good_code", "first_day", "last_day", F.col("days").cast("bigint").alias("days"),
        F.pow(others / F.col("baskets"), F.col("with_good") - 1).alias("chance"),
        (F.col("amount") * F.col("missed") / others).alias("lost_amount"),
    ).where(F.col("chance") < GAP_CHANCE)
