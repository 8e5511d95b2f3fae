"""Results are the same when every data join shuffles (sort-merge) instead of broadcasting.

This is the plan large inputs get; skew handling is left enabled with low
thresholds so adaptive execution may split any partition it finds hot.
"""

from __future__ import annotations

from collections import Counter

import pytest

from tillwright.plans import lines, sales

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("job", [sales.daily_final_sales, lines.paid_lines_once, lines.daily_shop_sales])
def test_shuffled_and_split_joins_agree(spark, table_root, job):
    plain = Counter(tuple(r) for r in job(spark, table_root).collect())
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for key, value in SKEW_SETTINGS.items():
            spark.conf.set(key, value)
        df = job(spark, table_root)
        skewed = Counter(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan.replace("BroadcastHashJoin [layout", "")
    assert skewed == plain
