"""Results do not depend on the session time zone."""

from __future__ import annotations

from collections import Counter

import pytest

from tillwright.plans import feeds, lines, promotion_jobs


@pytest.mark.parametrize(
    "job", [feeds.clean_sale_items, promotion_jobs.normalize_promotions, lines.paid_lines_once, feeds.normalize_fractional_times]
)
def test_same_result_in_any_session_zone(spark, small_root, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(Counter(tuple(r) for r in job(spark, small_root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
