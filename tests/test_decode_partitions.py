"""Lines are dealt over tasks before decoding only where the session asks for it."""

from __future__ import annotations

from tillwright.plans.scope import latest_drop_day
from tillwright.sources.decode import DECODE_PARTITIONS, scan_drop_lines


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_lines_are_dealt_only_on_request(spark, small_root):
    plain = scan_drop_lines(spark, small_root)
    spark.conf.set(DECODE_PARTITIONS, 6)
    try:
        dealt = scan_drop_lines(spark, small_root)
        assert exchanges(plain) == 0 and exchanges(dealt) == 1
        assert dealt.count() == plain.count()
        assert latest_drop_day(spark, small_root).isoformat() == "2024-06-16"
    finally:
        spark.conf.unset(DECODE_PARTITIONS)
