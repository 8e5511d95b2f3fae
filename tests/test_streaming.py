"""Streaming jobs end equal to their batch counterparts, whatever the batch split or restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillwright.plans import feeds, lines, sales
from tillwright.plans.warehouse import shared_folder
from tillwright.sources.line_tables import FEED_TABLES
from tillwright.streaming import jobs

FEEDS = ("items", "payments", "products")


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def split_drops(small_root):
    """The small tables re-written as one file per feed and drop day, as drops would land."""
    folder = tempfile.mkdtemp(prefix="drops-")
    files = []
    for feed in FEEDS:
        table = pq.read_table(os.path.join(small_root, f"{FEED_TABLES[feed]}.parquet"))
        for day in sorted(set(table.column("drop_day").to_pylist())):
            path = os.path.join(folder, f"{feed}-{day}.parquet")
            pq.write_table(table.filter(pc.equal(table.column("drop_day"), day)), path)
            files.append((day, feed, path))
    return sorted(files)


def land_files(target, files):
    for _, feed, path in files:
        shutil.copy(path, os.path.join(target, f"{FEED_TABLES[feed]}-{os.path.basename(path)}"))


def run_in_two_parts(spark, split_drops, start):
    """Land the first half of the drops, run, land the rest, run again from the checkpoint."""
    source = tempfile.mkdtemp(prefix="landing-src-")
    work = tempfile.mkdtemp(prefix="stream-", dir=shared_folder(spark))
    half = len(split_drops) // 2
    for part in (split_drops[:half], split_drops[half:]):
        land_files(source, part)
        for q in start(source, work):
            q.awaitTermination()
            assert q.exception() is None
    return work


def sources(source, feeds_used):
    return {feed: os.path.join(source, f"{FEED_TABLES[feed]}*.parquet") for feed in feeds_used}


def test_stream_clean_sale_items(spark, small_root, split_drops):
    def start(source, work):
        return jobs.start_clean_sale_items(
            spark, sources(source, ["items"])["items"], f"{work}/out", f"{work}/ckpt", files_per_trigger=1
        )

    work = run_in_two_parts(spark, split_drops, start)
    key = ["banner", "drop_day", "file_name", "line_no", "flow_no", "amount", "price", "trade_date_timestamp"]
    assert rows(spark.read.parquet(f"{work}/out/accepted"), key) == rows(feeds.clean_sale_items(spark, small_root), key)
    qkey = ["banner", "drop_day", "file_name", "line_no", "reason"]
    assert rows(spark.read.parquet(f"{work}/out/quarantine"), qkey) == rows(
        feeds.quarantine_sale_items(spark, small_root), qkey
    )


def test_stream_ingest_drops(spark, small_root, split_drops):
    def start(source, work):
        return [jobs.start_ingest_drops(
            spark, sources(source, FEEDS), f"{work}/staged", f"{work}/landing", f"{work}/ckpt", files_per_trigger=1
        )]

    work = run_in_two_parts(spark, split_drops, start)
    cols = ["banner", "drop_day", "file_name", "line_no", "bar_code", "pay_type", "is_useful", "amount"]
    assert rows(spark.read.parquet(f"{work}/staged"), cols) == rows(sales.daily_staged_sales(spark, small_root), cols)


def test_stream_daily_shop_totals(spark, small_root, split_drops):
    def start(source, work):
        return [jobs.start_daily_shop_totals(
            spark, sources(source, ("items", "payments")), f"{work}/totals", f"{work}/landing", f"{work}/ckpt",
            files_per_trigger=1,
        )]

    work = run_in_two_parts(spark, split_drops, start)
    cols = ["banner", "retailer_shop_code", "day", "lines", "receipts", "quantity", "amount"]
    assert rows(spark.read.parquet(f"{work}/totals"), cols) == rows(lines.daily_shop_sales(spark, small_root), cols)


def test_stream_payment_matching(spark, small_root, split_drops):
    def start(source, work):
        return [jobs.start_payment_matching(
            spark, sources(source, ("items", "payments")), f"{work}/matches", f"{work}/landing", f"{work}/ckpt",
            files_per_trigger=1,
        )]

    work = run_in_two_parts(spark, split_drops, start)
    jobs.release_held_matches(spark, f"{work}/matches", f"{work}/landing")
    got = spark.read.parquet(f"{work}/matches")
    items = feeds.clean_sale_items(spark, small_root)
    pays = feeds.clean_payments(spark, small_root).collect()
    by_receipt = {}
    for p in pays:
        by_receipt.setdefault((p["banner"], p["flow_no_m"]), []).append(p)
    want = Counter()
    for it in items.collect():
        matches = [
            p for p in by_receipt.get((it["banner"], it["flow_no"]), [])
            if 0 <= (p["drop_day"] - it["drop_day"]).days <= 1
        ]
        first = min(matches, key=lambda p: (p["drop_day"], p["file_name"], p["line_no"]), default=None)
        late = sum(1 for p in matches if p["drop_day"] != it["drop_day"])
        want[(it["banner"], it["drop_day"], it["file_name"], it["line_no"], len(matches), late,
              first["pay_type"] if first else None)] += 1
    cols = ["banner", "drop_day", "file_name", "line_no", "tenders", "late_tenders", "first_pay_type"]
    assert rows(got, cols) == want


def test_unmatched_lines_wait_for_the_next_day(spark, small_root, split_drops):
    source = tempfile.mkdtemp(prefix="landing-src-")
    work = tempfile.mkdtemp(prefix="stream-", dir=shared_folder(spark))
    days = sorted({day for day, _, _ in split_drops})
    feeds_used = ("items", "payments")

    def run(upto):
        land_files(source, [f for f in split_drops if f[0] <= upto and f[1] in feeds_used])
        q = jobs.start_payment_matching(
            spark, sources(source, feeds_used), f"{work}/matches", f"{work}/landing", f"{work}/ckpt"
        )
        q.awaitTermination()
        assert q.exception() is None
        return spark.read.parquet(f"{work}/matches")

    first = run(days[0])
    assert first.where("tenders = 0").count() == 0
    assert first.count() > 0
    second = run(days[1])
    first_day = second.where(F.col("drop_day") == F.to_date(F.lit(days[0]), "yyyyMMdd"))
    all_first_day = feeds.clean_sale_items(spark, small_root).where(
        F.col("drop_day") == F.to_date(F.lit(days[0]), "yyyyMMdd")
    )
    assert first_day.count() == all_first_day.count()
    held = second.where((F.col("drop_day") == F.to_date(F.lit(days[1]), "yyyyMMdd")) & (F.col("tenders") == 0))
    assert held.count() == 0
    jobs.release_held_matches(spark, f"{work}/matches", f"{work}/landing")
    released = spark.read.parquet(f"{work}/matches")
    landed_lines = feeds.clean_sale_items(spark, small_root).where(
        F.col("drop_day") <= F.to_date(F.lit(days[1]), "yyyyMMdd")
    )
    assert released.count() == landed_lines.count()
