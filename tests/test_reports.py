"""Reports against direct definitions, and approximate queries against their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillwright.plans import analytics, feeds, lines, sales
from tillwright.sources.decode import scan_all_feeds


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_duplicate_lines_match_plain_grouping(spark, table_root):
    plain = (
        scan_all_feeds(spark, table_root)
        .groupBy("feed", "banner", "drop_day", "file_name", "text")
        .count()
        .where("count > 1")
        .withColumnRenamed("count", "copies")
    )
    assert rows(feeds.duplicate_line_report(spark, table_root)) == rows(plain)


def test_overcount_staged_amount_matches_staged_rows(spark, small_root):
    audit = {(r["banner"], r["day"]): r for r in lines.tender_overcount_audit(spark, small_root).collect()}
    staged = (
        sales.daily_staged_sales(spark, small_root)
        .where("is_useful = 1")
        .groupBy("banner", "day")
        .agg(F.sum("amount").alias("s"))
        .collect()
    )
    assert {(r["banner"], r["day"]): r["s"] for r in staged} == {k: v["staged_amount"] for k, v in audit.items()}
    for r in audit.values():
        assert r["staged_amount"] >= r["line_amount"] and r["final_amount"] >= r["line_amount"]


def test_reconcile_loses_no_line(spark, small_root):
    for r in lines.reconcile_staged_final(spark, small_root).collect():
        assert r["lost_lines"] == 0 and r["extra_rows"] >= 0 and r["final_lines"] == r["paid_lines"]


def test_feed_quality_law(spark, table_root):
    for r in feeds.feed_quality_report(spark, table_root).collect():
        assert r["lines"] == r["blank_lines"] + r["accepted"] + r["rejected"]


def test_approx_distinct_receipts_within_bound(spark, small_root):
    exact = {(r[0], r[1], r[2]): r[4] for r in lines.daily_shop_sales(spark, small_root).collect()}
    for r in analytics.approx_distinct_receipts(spark, small_root).collect():
        n = exact[(r[0], r[1], r[2])]
        assert abs(r["receipts_estimate"] - n) <= max(0.05 * n, 1)


def test_approx_quantiles_are_group_values_near_rank(spark, small_root):
    amounts = defaultdict(list)
    for r in lines.paid_lines_once(spark, small_root).collect():
        amounts[(r["banner"], r["day"])].append(r["amount"])
    for r in analytics.approx_amount_quantiles(spark, small_root).collect():
        values = sorted(amounts[(r["banner"], r["day"])])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_top_goods_bounds(spark, small_root):
    totals, per_good = defaultdict(float), defaultdict(float)
    for r in lines.paid_lines_once(spark, small_root).collect():
        totals[r["banner"]] += float(r["quantity"])
        per_good[(r["banner"], r["good_code"])] += float(r["quantity"])
    got = {(r[0], r[1]): float(r[2]) for r in analytics.approx_top_goods(spark, small_root).collect()}
    for (banner, good), q in per_good.items():
        t = totals[banner]
        if q >= 0.01 * t:
            assert (banner, good) in got
        if q < 0.005 * t:
            assert (banner, good) not in got
        if (banner, good) in got:
            assert abs(got[(banner, good)] - q) <= 0.001 * t + 1e-9


def test_sample_is_repeatable_and_sized(spark, table_root):
    a = rows(analytics.sample_sale_lines(spark, table_root, fraction=0.2, seed=7))
    b = rows(analytics.sample_sale_lines(spark, table_root, fraction=0.2, seed=7))
    assert a == b
    per_banner = Counter(r["banner"] for r in lines.paid_lines_once(spark, table_root).collect())
    sampled = Counter(key[0] for key in a.elements())
    for banner, n in per_banner.items():
        f = 0.2
        assert abs(sampled[banner] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
