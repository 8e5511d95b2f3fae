"""Reports that count staged and final rows, against the rows themselves."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillwright.operators.promotion_analysis import count_promotions_in_force
from tillwright.plans import lines, sales


def by_day(rows):
    return {(r["banner"], r["day"]): r.asDict() for r in rows.collect()}


def test_coverage_and_overcount_equal_the_built_rows(spark, table_root):
    number = lambda test: F.count_if(F.expr(test))
    staged = by_day(
        sales.daily_staged_sales(spark, table_root).groupBy("banner", "day").agg(
            number("true").alias("staged_rows"),
            number("is_useful = 1").alias("paid_rows"),
            number("bar_code IS NOT NULL").alias("barcoded_rows"),
        )
    )
    final = by_day(
        sales.daily_final_sales(spark, table_root).groupBy("banner", "day").agg(
            number("true").alias("final_rows"),
            number("product_code IS NOT NULL").alias("product_rows"),
            number("shop_code IS NOT NULL").alias("shop_rows"),
            number("promotion = 1").alias("promoted_rows"),
            F.sum("amount").alias("final_amount"),
        )
    )
    none = dict.fromkeys(("final_rows", "product_rows", "shop_rows", "promoted_rows"), 0)
    report = by_day(lines.join_coverage_report(spark, table_root))
    assert report == {day: row | {c: final.get(day, none)[c] for c in none} for day, row in staged.items()}
    audit = by_day(lines.tender_overcount_audit(spark, table_root))
    assert {day: row["final_amount"] for day, row in audit.items()} == {day: row["final_amount"] for day, row in final.items()}


def test_promotions_in_force_are_counted_at_every_moment(spark):
    # Made-up promotions: start, end and type; one ends before it starts.
    spans = [(1, 5, "a"), (3, 3, " "), (3, 9, "b"), (6, 7, None), (12, 12, "a"), (8, 2, "a"), (None, 4, "a")]
    rows = [("B1", 1, "g", "s", *span) for span in spans]
    table = spark.createDataFrame(
        rows, "banner string, drop_day int, promotion_good_id string, promotion_shop_id string, "
        "promotion_start long, promotion_end long, promotion_type string"
    )
    got = count_promotions_in_force(table).collect()
    for at in range(15):
        active = [kind for start, end, kind in spans if start is not None and start <= at <= end]
        found = [(r["promotions"], r["typed"]) for r in got if r["span_start"] <= at <= r["span_end"]]
        assert found == ([(len(active), sum(bool((kind or "").strip()) for kind in active))] if active else [])
