"""The command line runs reports and loads with the same results as the library."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from tillwright.__main__ import main
from tillwright.plans import feeds
from tillwright.plans.warehouse import Warehouse, shared_folder


def test_report_and_load(spark, small_root):
    scratch = tempfile.mkdtemp(prefix="cli-", dir=shared_folder(spark))
    out = os.path.join(scratch, "pay_type_mix")
    assert main(["report", "pay_type_mix", "--tables", small_root, "--out", out]) == 0
    got = Counter(tuple(r) for r in spark.read.parquet(out).select("banner", "drop_day", "pay_type", "tenders").collect())
    want = Counter(tuple(r) for r in feeds.pay_type_mix(spark, small_root).select("banner", "drop_day", "pay_type", "tenders").collect())
    assert got == want
    wh = os.path.join(scratch, "wh")
    assert main(["init-ledger", "--tables", small_root, "--warehouse", wh]) == 0
    assert main(["load-range", "--tables", small_root, "--warehouse", wh, "--banner", "BN27",
                 "--start", "20240603", "--end", "20240604"]) == 0
    assert Warehouse(spark, wh).final().count() > 0
    assert main(["load-range", "--tables", small_root, "--warehouse", wh, "--banner", "BN53",
                 "--start", "20240611", "--end", "20240613"]) == 1
