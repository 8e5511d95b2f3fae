"""Approximate summaries, sampling, demand forecasts and receipt anomaly scores.

All of them start from the paid lines counted once
(:func:`tillwright.plans.lines.paid_lines_once`). Each is a grouped
aggregation with algebraic or sketch states (counts, sums, HyperLogLog,
quantile summaries), so a hot shop or good only makes one group's partial
state larger, never one task's input: no group is collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import MONEY_TYPE, QUANTITY_TYPE, SUM_QUANTITY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import payments as payment_ops
from tillwright.operators.promotion_analysis import merge_promotion_windows
from tillwright.plans.feeds import decoded
from tillwright.plans.lines import LINE_KEY, PAID_LINE_COLUMNS, paid_lines_once
from tillwright.plans.sales import all_promotions
from tillwright.plans.warehouse import shared_folder


def approx_distinct_receipts(
    spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, relative_error: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct paid receipts per retailer shop and trade day."""
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "retailer_shop_code", "day")
        .agg(F.approx_count_distinct("flow_no", rsd=relative_error).alias("receipts_estimate"))
    )


def approx_amount_quantiles(
    spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of paid line amounts per retailer and trade day.

    ``percentile_approx`` returns amounts that occur in the group, with rank
    error at most ``n / accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "day")
        .agg(q.alias("q"))
        .select(
            "banner",
            "day",
            F.col("q")[0].cast(MONEY_TYPE).alias("p50"),
            F.col("q")[1].cast(MONEY_TYPE).alias("p90"),
            F.col("q")[2].cast(MONEY_TYPE).alias("p99"),
        )
    )


def approx_top_goods(
    spark: SparkSession, root: str, zone: str = DEFAULT_ZONE, share: float = 0.01
) -> DataFrame:
    """Goods selling at least ``share`` of their retailer's paid quantity.

    One aggregation pass gives each good's total (partial sums are combined
    map-side, so the shuffle carries one row per good and task); retailer
    totals are a second, tiny aggregation of those. Totals are exact, which
    is within any approximation bound.
    """
    per_good = (
        paid_lines_once(spark, root, zone)
        .groupBy("banner", "good_code")
        .agg(F.sum("quantity").alias("q"))
    )
    totals = per_good.groupBy("banner").agg(F.sum("q").alias("t"))
    return (
        per_good.join(totals, "banner")
        .where(F.col("q") >= F.col("t") * F.lit(share))
        .select("banner", "good_code", F.col("q").cast(SUM_QUANTITY_TYPE).alias("quantity_estimate"))
    )


def sample_sale_lines(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Repeatable Bernoulli sample of paid lines.

    Each line is kept when a hash of its key and the seed falls below
    ``fraction``: independent per line, and the same whatever the
    partitioning, retries or executor losses.
    """
    scale = float(1 << 53)
    u = F.pmod(F.xxhash64(*[F.col(c) for c in LINE_KEY], F.lit(seed)), F.lit(1 << 53)) / F.lit(scale)
    return paid_lines_once(spark, root, zone).where(u < F.lit(fraction)).select(*PAID_LINE_COLUMNS)


def forecast_good_demand(
    spark: SparkSession,
    root: str,
    horizon_days: int = 7,
    history_days: int = 28,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Daily paid quantity forecast per retailer shop and good for the days after the data.

    The model is deliberately simple and explainable:

    * ``baseline`` - mean daily quantity over the retailer's last
      ``history_days`` days, or as many as its data covers, leaving out days on
      which the good was sold under a promotion (days without sales count as zero);
    * ``uplift`` - the good's mean quantity on promoted sale days over its
      mean on regular sale days across all history (1 when either is missing);
    * a forecast day is promoted when the retailer's latest promotion
      snapshot has a window for the good and shop covering that day's noon.

    ``forecast_quantity = baseline * (uplift if promoted else 1)``.
    """
    shared_folder(spark)
    lines = paid_lines_once(spark, root, zone)
    # One row per shop, good and sale day; computed once and reused by the
    # three aggregations below.
    daily = (
        lines.groupBy("banner", "retailer_shop_code", "good_code", "day")
        .agg(F.sum("quantity").alias("qty"), F.max("promoted").alias("promoted"))
        .checkpoint()
    )
    last_day = daily.groupBy("banner").agg(
        F.max("day").alias("last_day"),
        F.least(F.lit(history_days), F.date_diff(F.max("day"), F.min("day")) + 1).alias("history"),
    )
    recent = (
        daily.join(last_day, "banner")
        .where(F.col("day") > F.date_sub("last_day", history_days))
        .groupBy("banner", "retailer_shop_code", "good_code", "last_day", "history")
        .agg(
            F.sum(F.when(F.col("promoted") == 0, F.col("qty"))).alias("regular"),
            F.sum("promoted").alias("promoted_days"),
            F.sum("qty").alias("total"),
        )
        # A good promoted on every day has no regular day to go by.
        .withColumn(
            "baseline",
            F.when(F.col("promoted_days") < F.col("history"), F.coalesce("regular", F.lit(0)) / (F.col("history") - F.col("promoted_days")))
            .otherwise(F.col("total") / F.col("history")),
        )
        .drop("regular", "promoted_days", "total", "history")
    )
    uplift = (
        daily.groupBy("banner", "good_code")
        .agg(
            F.avg(F.when(F.col("promoted") == 1, F.col("qty"))).alias("promo_mean"),
            F.avg(F.when(F.col("promoted") == 0, F.col("qty"))).alias("regular_mean"),
        )
        .select(
            "banner",
            "good_code",
            F.coalesce(F.col("promo_mean") / F.col("regular_mean"), F.lit(1.0)).cast("double").alias("uplift"),
        )
    )
    days = F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))
    grid = recent.select("*", F.explode(days).alias("forecast_day"))
    promos = all_promotions(spark, root, False, zone)
    latest = promos.groupBy("banner").agg(F.max("drop_day").alias("drop_day"))
    windows = merge_promotion_windows(promos.join(latest, ["banner", "drop_day"])).select(
        F.col("banner").alias("w_banner"),
        F.col("promotion_good_id").alias("w_good"),
        F.col("promotion_shop_id").alias("w_shop"),
        "window_start",
        "window_end",
    )
    noon = F.unix_millis(
        F.to_timestamp(F.concat(F.date_format("forecast_day", "yyyy-MM-dd"), F.lit(" 12:00:00 " + zone)),
                       "yyyy-MM-dd HH:mm:ss VV")
    )
    grid = grid.withColumn("noon_ms", noon)
    cond = (
        (grid["banner"] == windows["w_banner"])
        & (grid["good_code"] == windows["w_good"])
        & (grid["retailer_shop_code"] == windows["w_shop"])
        & (grid["noon_ms"] >= windows["window_start"])
        & (grid["noon_ms"] <= windows["window_end"])
    )
    flagged = grid.join(windows, cond, "left").withColumn(
        "promoted", F.when(F.col("window_start").isNotNull(), 1).otherwise(0)
    )
    return (
        flagged.join(uplift, ["banner", "good_code"], "left")
        .withColumn("uplift", F.coalesce("uplift", F.lit(1.0)))
        .select(
            "banner",
            "retailer_shop_code",
            "good_code",
            "forecast_day",
            F.col("baseline").cast("double").alias("baseline"),
            "promoted",
            F.when(F.col("promoted") == 1, F.col("baseline") * F.col("uplift"))
            .otherwise(F.col("baseline"))
            .cast(QUANTITY_TYPE)
            .alias("forecast_quantity"),
        )
    )


ANOMALY_FEATURES = ("log_amount", "lines", "tenders", "hour")


def detect_anomalous_receipts(
    spark: SparkSession, root: str, threshold: float = 3.5, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Score paid receipts against their shop's normal pattern; keep the unusual ones.

    Per receipt (banner, drop day, receipt number): basket lines, log of the
    amount, tender count and hour of the first sale. Each feature becomes a
    z-score against the shop's mean and standard deviation (algebraic
    aggregates, combined map-side). A tender count takes few values, so its
    score tells how rare it is: a count that a share ``p`` of the shop's receipts
    has scores ``sqrt(-2 ln p)``, about what a normal value that rare would. The
    score is the largest absolute one; ``reason`` names that feature. Receipts
    scoring at least ``threshold`` are returned with every score.
    """
    shared_folder(spark)
    lines = paid_lines_once(spark, root, zone)
    tenders = (
        payment_ops.clean_payments(decoded(spark, root, "payments"))
        .groupBy("banner", "drop_day", F.col("flow_no_m").alias("flow_no"))
        .agg(F.count(F.lit(1)).alias("tenders"))
    )
    receipts = (
        lines.groupBy("banner", "drop_day", "flow_no")
        .agg(
            F.min("retailer_shop_code").alias("retailer_shop_code"),
            F.count(F.lit(1)).cast("double").alias("lines"),
            F.sum("amount").alias("amount"),
            F.min("trade_date_time").alias("first_time"),
        )
        .join(tenders, ["banner", "drop_day", "flow_no"], "left")
        .select(
            "banner",
            "drop_day",
            "flow_no",
            "retailer_shop_code",
            "amount",
            "first_time",
            F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))).alias("log_amount"),
            "lines",
            F.coalesce("tenders", F.lit(0)).cast("double").alias("tenders"),
            F.substring("first_time", 12, 2).cast("double").alias("hour"),
        )
        .checkpoint()
    )
    shop = ["banner", "retailer_shop_code"]
    stats = receipts.groupBy(*shop).agg(
        F.count(F.lit(1)).alias("shop_receipts"),
        *[F.avg(f).alias(f"{f}_mean") for f in ANOMALY_FEATURES],
        *[F.stddev_samp(f).alias(f"{f}_sd") for f in ANOMALY_FEATURES],
    )
    scored = receipts.join(stats, shop)
    for f in ANOMALY_FEATURES:
        sd = F.col(f"{f}_sd")
        scored = scored.withColumn(
            f"z_{f}", F.when(sd > 0, (F.col(f) - F.col(f"{f}_mean")) / sd).otherwise(F.lit(0.0))
        )
    counts = receipts.groupBy(*shop, "tenders").agg(F.count(F.lit(1)).alias("alike"))
    rarity = F.sqrt(-2 * F.log(F.col("alike") / F.col("shop_receipts")))
    scored = scored.join(counts, [*shop, "tenders"]).withColumn("z_tenders", rarity)
    zs = [F.abs(F.col(f"z_{f}")) for f in ANOMALY_FEATURES]
    score = F.greatest(*zs)
    reason = F.when(zs[0] == score, F.lit(ANOMALY_FEATURES[0]))
    for f, z in zip(ANOMALY_FEATURES[1:], zs[1:]):
        reason = reason.when(z == score, F.lit(f))
    return (
        scored.withColumn("score", score)
        .where(F.col("score") >= threshold)
        .select(
            "banner",
            "drop_day",
            "flow_no",
            "retailer_shop_code",
            "amount",
            F.col("lines").cast("bigint").alias("lines"),
            F.col("tenders").cast("bigint").alias("tenders"),
            "first_time",
            "score",
            reason.alias("reason"),
            *[F.col(f"z_{f}") for f in ANOMALY_FEATURES],
        )
    )
