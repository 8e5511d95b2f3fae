"""Analyses over normalised promotion snapshots.

Each ``(banner, drop_day)`` is one snapshot. Grouping keys always include the
good and shop, so a window or self-join only ever sees the promotions of one
good in one shop of one snapshot, a set bounded by the retailer's promotion
calendar rather than by sales volume.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions import local_text_to_epoch_millis
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators.enrich import promotion_flag

SNAPSHOT_GROUP = ["banner", "drop_day", "promotion_good_id", "promotion_shop_id"]


def merge_promotion_windows(promotions: DataFrame) -> DataFrame:
    """Collapse windows that share an instant (directly or by a chain) into intervals.

    Gaps-and-islands over each group sorted by start: a window opens a new
    interval when it starts after every earlier window has ended. One sort per
    group, no pairwise comparison. A window that ends before it starts holds no
    instant and is left out.
    """
    promotions = promotions.where("coalesce(promotion_start <= promotion_end, true)")
    order = Window.partitionBy(*SNAPSHOT_GROUP).orderBy("promotion_start", "promotion_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.when(
        F.max("promotion_end").over(before).isNull()
        | (F.col("promotion_start") > F.max("promotion_end").over(before)),
        1,
    ).otherwise(0)
    islands = promotions.withColumn("opens", opened).withColumn("island", F.sum("opens").over(upto))
    return islands.groupBy(*SNAPSHOT_GROUP, "island").agg(
        F.min("promotion_start").alias("window_start"),
        F.max("promotion_end").alias("window_end"),
        F.count(F.lit(1)).alias("promotions"),
        F.array_sort(F.collect_set("promotion_type")).alias("types"),
    ).drop("island")


def promotion_overlap_report(promotions: DataFrame) -> DataFrame:
    """Pairs of promotions of one good and shop in a snapshot whose windows overlap.

    A self equi-join on the snapshot group with the overlap test as a residual
    condition; only overlapping pairs are produced, each once, ordered by
    ``(file_name, line_no)``.
    """
    cols = [*SNAPSHOT_GROUP, "file_name", "line_no", "promotion_start", "promotion_end"]
    a = promotions.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    b = promotions.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    same_group = [a[f"a_{c}"] == b[f"b_{c}"] for c in SNAPSHOT_GROUP]
    cond = same_group[0]
    for c in same_group[1:]:
        cond = cond & c
    ordered = (a["a_file_name"] < b["b_file_name"]) | (
        (a["a_file_name"] == b["b_file_name"]) & (a["a_line_no"] < b["b_line_no"])
    )
    starts, ends = (a["a_promotion_start"], b["b_promotion_start"]), (a["a_promotion_end"], b["b_promotion_end"])
    overlap = F.greatest(*starts) <= F.least(*ends)
    pairs = a.join(b, cond & ordered & overlap, "inner")
    return pairs.select(
        F.col("a_banner").alias("banner"),
        F.col("a_drop_day").alias("drop_day"),
        F.col("a_promotion_good_id").alias("promotion_good_id"),
        F.col("a_promotion_shop_id").alias("promotion_shop_id"),
        F.col("a_file_name").alias("file_name_a"),
        F.col("a_line_no").alias("line_no_a"),
        F.col("b_file_name").alias("file_name_b"),
        F.col("b_line_no").alias("line_no_b"),
        (
            F.least(F.col("a_promotion_end"), F.col("b_promotion_end"))
            - F.greatest(F.col("a_promotion_start"), F.col("b_promotion_start"))
        ).alias("overlap_ms"),
    )


def count_promotions_in_force(promotions: DataFrame) -> DataFrame:
    """How many promotions apply to a good in a shop, over disjoint spans of time.

    Returns ``(banner, drop_day, promotion_good_id, promotion_shop_id,
    span_start, span_end, promotions, typed)``, both ends inclusive; ``typed``
    counts those whose type is not blank. Spans without a promotion are left out.
    """
    edges = (
        promotions.where("promotion_start <= promotion_end")
        .withColumn("typed", promotion_flag())
        .selectExpr(*SNAPSHOT_GROUP, "stack(2, promotion_start, 1, typed, promotion_end + 1, -1, -typed) AS (span_start, one, typed)")
        .groupBy(*SNAPSHOT_GROUP, "span_start").agg(F.sum("one").alias("one"), F.sum("typed").alias("typed"))
    )
    in_order = Window.partitionBy(*SNAPSHOT_GROUP).orderBy("span_start")
    return edges.select(
        *SNAPSHOT_GROUP,
        "span_start",
        (F.lead("span_start").over(in_order) - 1).alias("span_end"),
        F.sum("one").over(in_order).alias("promotions"),
        F.sum("typed").over(in_order).alias("typed"),
    ).where("promotions > 0")


def latest_snapshot_days(snapshot_days: DataFrame, on_or_before) -> DataFrame:
    """Each retailer's latest snapshot day not after ``on_or_before`` (a date Column)."""
    return (
        snapshot_days.where(F.col("drop_day") <= on_or_before)
        .groupBy("banner")
        .agg(F.max("drop_day").alias("drop_day"))
    )


def active_promotions_at(
    promotions: DataFrame, snapshot_days: DataFrame, at: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Promotions in force at local time ``at`` (``yyyy-MM-dd HH:mm:ss``).

    Each retailer's snapshot is its latest drop not after the date of ``at``.
    """
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", at):
        raise ValueError(f"expected local time 'yyyy-MM-dd HH:mm:ss', got {at!r}")
    at_ms = local_text_to_epoch_millis(f"'{at}'", zone)
    latest = latest_snapshot_days(snapshot_days, F.to_date(F.lit(at[:10])))
    return (
        promotions.join(latest, ["banner", "drop_day"], "inner")
        .where((F.col("promotion_start") <= at_ms) & (at_ms <= F.col("promotion_end")))
        .select(
            "banner",
            "drop_day",
            "promotion_good_id",
            "promotion_shop_id",
            "promotion_type",
            "promotion_start",
            "promotion_end",
        )
    )


IDENTITY = ["promotion_type", "promotion_good_id", "promotion_shop_id", "promotion_start", "promotion_end"]


def promotion_snapshot_changes(promotions: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """Identities whose row count differs between consecutive snapshots of a retailer.

    ``snapshot_days`` lists every ``(banner, drop_day)`` holding promotion
    lines; the previous snapshot of a day is the retailer's latest earlier one.
    """
    by_retailer = Window.partitionBy("banner").orderBy("drop_day")
    pairs = (
        snapshot_days.select("banner", "drop_day")
        .distinct()
        .withColumn("previous_day", F.lag("drop_day").over(by_retailer))
        .where(F.col("previous_day").isNotNull())
    )
    counts = promotions.groupBy("banner", "drop_day", *IDENTITY).agg(F.count(F.lit(1)).alias("n"))
    after = counts.join(pairs.select("banner", "drop_day"), ["banner", "drop_day"], "inner").withColumnRenamed(
        "n", "after"
    )
    before = (
        counts.withColumnRenamed("drop_day", "previous_day")
        .join(pairs, ["banner", "previous_day"], "inner")
        .drop("previous_day")
        .withColumnRenamed("n", "before")
    )
    joined = after.join(before, ["banner", "drop_day", *IDENTITY], "full_outer").select(
        "banner",
        "drop_day",
        *IDENTITY,
        F.coalesce("before", F.lit(0)).cast("bigint").alias("before"),
        F.coalesce("after", F.lit(0)).cast("bigint").alias("after"),
    )
    change = (
        F.when(F.col("before") == 0, F.lit("added"))
        .when(F.col("after") == 0, F.lit("removed"))
        .otherwise(F.lit("count_changed"))
    )
    return joined.where(F.col("before") != F.col("after")).select(
        "banner", "drop_day", *IDENTITY, change.alias("change"), "before", "after"
    )
