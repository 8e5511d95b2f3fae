"""Withdrawn drops leave the tables as if they had never been loaded."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwright.plans import warehouse as W
from tillwright.plans import withdrawals

BANNER, OTHER = "BN53", "BN11"
FIRST, LAST = dt.date(2024, 6, 10), dt.date(2024, 6, 14)


def fresh(spark):
    return W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))


def tables(warehouse):
    return {name: Counter(tuple(r) for r in getattr(warehouse, name)().collect()) for name in ("staged", "final", "promotions")}


def one_by_one(spark, root, without=()):
    """Load the drops of the range as single loads, except some."""
    warehouse = fresh(spark)
    for n in range((LAST - FIRST).days + 1):
        day = FIRST + dt.timedelta(days=n)
        if day not in without:
            try:
                W.load_date_range(warehouse, root, BANNER, day, day)
            except W.LoadFailed:
                assert day == dt.date(2024, 6, 12)  # The retailer sent nothing on this day.
    return warehouse


def test_history_equals_single_loads(spark, small_root):
    warehouse = fresh(spark)
    drops = withdrawals.load_history(warehouse, small_root, BANNER, FIRST, LAST)
    assert [d.day for d in drops] == [10, 11, 13, 14]
    once = tables(warehouse)
    assert once == tables(one_by_one(spark, small_root)) and all(once.values())
    withdrawals.load_history(warehouse, small_root, BANNER, FIRST, LAST)
    assert tables(warehouse) == once


@pytest.mark.parametrize("first, last", [(13, 13), (13, 14)])
def test_withdrawn_drops_were_never_loaded(spark, small_root, first, last):
    first, last = (dt.date(2024, 6, n) for n in (first, last))
    warehouse = fresh(spark)
    withdrawals.load_history(warehouse, small_root, OTHER, FIRST, FIRST)
    other = tables(warehouse)
    withdrawals.load_history(warehouse, small_root, BANNER, FIRST, LAST)
    before = tables(warehouse)
    assert withdrawals.withdraw_drops(warehouse, small_root, BANNER, last, first - dt.timedelta(days=1)).isEmpty()
    assert tables(warehouse) == before

    of_drops = (F.col("banner") == BANNER) & F.col("drop_day").between(first, last)
    days = {r["day"] for r in warehouse.staged().where(of_drops).collect()}
    rebuilt = withdrawals.withdraw_drops(warehouse, small_root, BANNER, first, last).collect()
    after = tables(warehouse)
    clean = tables(one_by_one(spark, small_root, {first, last}))
    assert after == {name: clean[name] + other[name] for name in clean} != before
    assert Counter(map(tuple, rebuilt)) == Counter({r: n for r, n in clean["final"].items() if r[-2] in days})
    assert withdrawals.withdraw_drops(warehouse, small_root, BANNER, first, last).isEmpty()
    assert tables(warehouse) == after

    withdrawals.withdraw_drops(warehouse, small_root, BANNER, FIRST, LAST)
    assert tables(warehouse) == other
