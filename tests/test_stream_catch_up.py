"""The catch-up stream ends as day-by-day loads do, whatever the order in which files land."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillwright.plans import warehouse as W
from tillwright.sources.line_tables import FEED_TABLES, FEEDS
from tillwright.streaming import catch_up

STAMP = W.RunStamp("192.0.2.1", "test-host", "test")
DAYS = ("20240603", "20240604", "20240605", "20240606")
BANNERS = ("BN11", "BN27", "BN53")
# This drop lacks its payment file, and this one is loaded before the stream starts.
INCOMPLETE, COVERED = ("BN53", "20240604"), ("BN27", "20240603")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def new_folder(spark):
    return tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark))


@pytest.fixture(scope="module")
def files(small_root):
    """A file for each feed, drop and half of its lines."""
    folder, found = tempfile.mkdtemp(prefix="drops-"), []
    for feed in FEEDS:
        table = pq.read_table(os.path.join(small_root, f"{FEED_TABLES[feed]}.parquet"))
        for banner in BANNERS:
            for day in DAYS:
                own = table.filter(pc.and_(pc.equal(table["banner"], banner), pc.equal(table["drop_day"], day)))
                if feed == "payments" and (banner, day) == INCOMPLETE:
                    continue
                for part in (0, 1):
                    path = os.path.join(folder, f"{FEED_TABLES[feed]}-{banner}-{day}-{part}.parquet")
                    pq.write_table(own.slice(part * len(own) // 2, (part + 1) * len(own) // 2 - part * len(own) // 2), path)
                    found.append((day, banner, feed, part, path))
    return sorted(found)


@pytest.fixture(scope="module")
def by_day(spark, small_root):
    """Tables after loading the complete drops in day order."""
    warehouse = W.Warehouse(spark, new_folder(spark))
    for day in DAYS:
        W.load_ranges(warehouse, small_root, [(b, day, day) for b in BANNERS if (b, day) not in (INCOMPLETE, COVERED)], STAMP)
    return warehouse


def seeded(spark):
    warehouse = W.Warehouse(spark, new_folder(spark))
    banner, day = COVERED
    warehouse.seed_ledger(W.ledger_events(spark, [(banner, day, "success", "loaded", None)], STAMP))
    return warehouse


def run(spark, small_root, warehouse, source, work, **options):
    query = catch_up.start_catch_up_ledger(
        spark, {feed: os.path.join(source, f"{FEED_TABLES[feed]}*.parquet") for feed in FEEDS},
        warehouse, small_root, f"{work}/landing", f"{work}/checkpoint", stamp=STAMP, **options,
    )
    query.awaitTermination()
    assert query.exception() is None


def test_any_order_of_files_gives_the_tables_of_daily_loads(spark, small_root, files, by_day):
    warehouse, source, work = seeded(spark), tempfile.mkdtemp(prefix="landing-src-"), new_folder(spark)
    # Later days land first, and the halves of most files with different runs of the stream.
    turns = {path: (day in DAYS[:2], part and feed != "products") for day, _, feed, part, path in files}
    for turn in sorted(set(turns.values())):
        for path in (p for p, own in turns.items() if own == turn):
            shutil.copy(path, source)
        run(spark, small_root, warehouse, source, work)
    for name in ("staged", "promotions", "final"):
        assert rows(getattr(warehouse, name)()) == rows(getattr(by_day, name)()), name
    counts = by_day.staged().groupBy("banner", F.col("drop_day").alias("day")).count()
    loaded = catch_up.loaded_drops(warehouse, f"{work}/landing")
    assert rows(loaded) == rows(counts)
    assert {(r["banner"], r["day"].strftime("%Y%m%d")) for r in loaded.collect()} == {(b, d) for b in BANNERS for d in DAYS} - {INCOMPLETE, COVERED}


def test_one_failing_retailer_stops_no_other(spark, small_root, files, by_day, monkeypatch):
    together = catch_up._load_together

    def failing(warehouse, source, root, drops, latest):
        if "BN11" in drops:
            raise OSError("made up for the test")
        return together(warehouse, source, root, drops, latest)

    monkeypatch.setattr(catch_up, "_load_together", failing)
    warehouse, source, work = seeded(spark), tempfile.mkdtemp(prefix="landing-src-"), new_folder(spark)
    for *_, path in files:
        shutil.copy(path, source)
    run(spark, small_root, warehouse, source, work)
    assert rows(warehouse.final()) == rows(by_day.final().where("banner <> 'BN11'"))
    errors = warehouse.ledger().where("log_level = 'error'").collect()
    assert {(r["banner"], r["data_day"]) for r in errors} == {("BN11", day) for day in DAYS}
