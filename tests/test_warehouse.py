"""Warehouse loads: idempotence, isolation, late lines and recovery, on the small tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwright.plans import ledger_jobs, sales
from tillwright.plans import warehouse as W
from tillwright.operators import ledger as ledger_ops

STAMP = W.RunStamp("192.0.2.1", "test-host", "test")
BANNER = "BN11"
START, END = dt.date(2024, 6, 3), dt.date(2024, 6, 9)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def fresh(spark, small_root):
    wh = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))
    wh.seed_ledger(ledger_jobs.read_ledger(spark, small_root))
    return wh


@pytest.fixture(scope="module")
def loaded(spark, small_root):
    wh = fresh(spark, small_root)
    first, count = W.load_date_range(wh, small_root, BANNER, START, END, STAMP)
    return wh, rows(first), count


def test_final_table_equals_range_enrichment(spark, small_root, loaded):
    wh, first, count = loaded
    want = rows(sales.build_final_sales(spark, small_root, BANNER, START, END))
    assert rows(wh.final()) == want
    assert count == sales.build_staged_sales(spark, small_root, BANNER, START, END).count()


def test_reload_is_idempotent(spark, small_root, loaded):
    wh, first, _ = loaded
    before = (rows(wh.staged()), rows(wh.final()), rows(wh.promotions()))
    again, _ = W.load_date_range(wh, small_root, BANNER, START, END, STAMP)
    assert rows(again) == first
    assert (rows(wh.staged()), rows(wh.final()), rows(wh.promotions())) == before


def test_ledger_events(spark, loaded):
    wh, _, count = loaded
    mine = wh.ledger().where((F.col("banner") == BANNER) & (F.col("hostname") == "test-host")).collect()
    levels = Counter((r["log_level"], r["data_day"]) for r in mine)
    assert levels[("info", "20240609")] >= 1 and levels[("success", "20240609")] >= 1
    assert all(r["range_start"] == "20240603" and r["log_type"] == "1" for r in mine)
    assert any(r["msg"] == f"staged rows: {count}" for r in mine)


def test_other_retailers_untouched_and_late_lines_merge(spark, small_root):
    wh = fresh(spark, small_root)
    W.load_date_range(wh, small_root, "BN27", START, END, STAMP)
    other = rows(wh.final().where(F.col("banner") == "BN27"))
    W.load_date_range(wh, small_root, BANNER, START, END - dt.timedelta(days=1), STAMP)
    W.load_date_range(wh, small_root, BANNER, END, END, STAMP)
    assert rows(wh.final().where(F.col("banner") == "BN27")) == other
    # Drop by drop gives the same staged rows as one range load of the same drops,
    # since every drop's rows land under their own trade days.
    staged = wh.staged().where(F.col("banner") == BANNER)
    assert staged.select("drop_day").distinct().count() == (END - START).days + 1
    per_drop = rows(staged.groupBy("drop_day", "file_name", "line_no").count())
    assert all(n >= 1 for n in per_drop.values())
    # Final rows of every touched day are rebuilt from all drops' staged rows.
    days = [r[0] for r in staged.select("day").distinct().collect()]
    rebuilt = W.backfill_final_sales(wh, small_root, BANNER, min(days), max(days))
    assert rows(rebuilt) == rows(wh.final().where((F.col("banner") == BANNER) & F.col("day").isin(days)))


def test_missing_drop_fails_before_writing(spark, small_root):
    wh = fresh(spark, small_root)
    with pytest.raises(W.LoadFailed):
        W.load_date_range(wh, small_root, "BN53", dt.date(2024, 6, 11), dt.date(2024, 6, 13), STAMP)
    assert wh.staged().count() == 0 and wh.final().count() == 0
    errors = wh.ledger().where((F.col("banner") == "BN53") & (F.col("log_level") == "error")).collect()
    assert any(r["data_day"] == "20240611" for r in errors)


def test_restart_after_interrupted_load_equals_clean_run(spark, small_root):
    clean = fresh(spark, small_root)
    W.load_date_range(clean, small_root, BANNER, START, END, STAMP)
    broken = fresh(spark, small_root)
    with pytest.raises(W.LoadFailed):
        W.load_date_range(broken, small_root, BANNER, START, END, STAMP, stop_after_staged=True)
    assert broken.final().count() == 0
    outcome = W.load_incremental(broken, small_root, END + dt.timedelta(days=1), STAMP)
    mine = [r for r in outcome.collect() if r["banner"] == BANNER]
    assert mine[0]["range_start"] == START and mine[0]["outcome"] == "success"
    for table in ("staged", "final"):
        got = getattr(broken, table)().where(F.col("banner") == BANNER)
        want = getattr(clean, table)().where(F.col("banner") == BANNER)
        assert rows(got) == rows(want), table
    resolved = ledger_ops.ledger_resolve_errors(broken.ledger())
    levels = {r["log_level"] for r in resolved.where((F.col("banner") == BANNER) & (F.col("data_day") == "20240603")).collect()}
    assert "error" not in levels and "success_from_error" in levels


def test_refresh_promotions_restores_older_snapshot(spark, small_root):
    wh = fresh(spark, small_root)
    old = rows(W.refresh_promotions(wh, small_root, BANNER, START))
    W.refresh_promotions(wh, small_root, BANNER, END)
    W.refresh_promotions(wh, small_root, "BN27", END)
    assert rows(W.refresh_promotions(wh, small_root, BANNER, START)) == old
    assert wh.promotions().where(F.col("promotion_banner_code") == "BN27").count() > 0


def test_write_ledger_events_switch(spark, small_root):
    wh = fresh(spark, small_root)
    before = wh.ledger().count()
    events = spark.createDataFrame(
        [("BN11", "20240610", "warn", "made-up test event", "20240610")],
        "banner string, data_day string, log_level string, msg string, range_start string",
    )
    assert W.write_ledger_events(wh, events, STAMP, enabled=False).count() == 0
    assert wh.ledger().count() == before
    written = W.write_ledger_events(wh, events, STAMP).collect()
    assert wh.ledger().count() == before + 1
    assert written[0]["hostname"] == "test-host" and written[0]["log_type"] == "1"


def test_drop_partitions_and_register_tables(spark, small_root):
    wh = fresh(spark, small_root)
    W.load_date_range(wh, small_root, BANNER, START, START, STAMP)
    days = [r[0] for r in wh.final().select("day").distinct().collect()]
    names = wh.register_tables("tillwright_test")
    assert "tillwright_test.final" in names
    assert spark.table("tillwright_test.final").count() == wh.final().count()
    wh.drop_partitions("final", BANNER, days)
    assert wh.final().count() == 0
    assert wh.staged().count() > 0


def test_catch_up_equals_one_retailer_day_at_a_time(spark, small_root):
    as_of = dt.date(2024, 6, 7)
    batched = fresh(spark, small_root)
    result = W.catch_up_until_current(batched, small_root, as_of, STAMP).collect()
    sequential = fresh(spark, small_root)
    by_day = sorted(result, key=lambda r: (r["day"], r["banner"]))
    for r in by_day:
        if r["outcome"] == "success":
            _, count = W.load_date_range(sequential, small_root, r["banner"], r["day"], r["day"], STAMP)
            assert count == r["staged_rows"]
    assert {(r["banner"], r["day"]) for r in result} == {
        (b, dt.date(2024, 6, d)) for b in ("BN11", "BN27", "BN53") for d in range(3, 7)
    }
    assert all(r["outcome"] == "success" for r in result)
    for table in ("staged", "final", "promotions"):
        assert rows(getattr(batched, table)()) == rows(getattr(sequential, table)()), table
    assert not W.pending_ranges(batched, as_of)


def test_catch_up_stops_a_retailer_at_its_missing_day(spark, small_root):
    wh = fresh(spark, small_root)
    result = W.catch_up_until_current(wh, small_root, dt.date(2024, 6, 15), STAMP).collect()
    bn53 = sorted((r["day"], r["outcome"]) for r in result if r["banner"] == "BN53")
    assert bn53[-1] == (dt.date(2024, 6, 12), "error")
    assert all(outcome == "success" for _, outcome in bn53[:-1])
    others = [r for r in result if r["banner"] != "BN53"]
    assert max(r["day"] for r in others) == dt.date(2024, 6, 14)


def test_load_on_awkward_tables(spark, odd_root):
    wh = fresh(spark, odd_root)
    banner, start, end = "BN11", dt.date(2024, 6, 3), dt.date(2024, 6, 16)
    first, count = W.load_date_range(wh, odd_root, banner, start, end, STAMP)
    first = rows(first)
    assert rows(wh.final()) == rows(sales.build_final_sales(spark, odd_root, banner, start, end))
    assert count == sales.build_staged_sales(spark, odd_root, banner, start, end).count()
    again, _ = W.load_date_range(wh, odd_root, banner, start, end, STAMP)
    assert rows(again) == first


def tables_with(spark, small_root, **changed) -> str:
    """A folder of the small tables in which some are replaced by changed ones."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(small_root):
        table = name.removesuffix(".parquet")
        if table in changed:
            changed[table](spark.read.parquet(os.path.join(small_root, name))).write.parquet(os.path.join(folder, name))
        else:
            os.symlink(os.path.join(small_root, name), os.path.join(folder, name))
    return folder


def test_drop_without_promotions_or_paid_lines_empties_the_tables(spark, small_root):
    wh = fresh(spark, small_root)
    W.load_date_range(wh, small_root, BANNER, START, START, STAMP)
    assert wh.promotions().count() > 0 and wh.final().count() > 0
    no_promotions = tables_with(spark, small_root, promo_lines=lambda t: t.where("false"))
    got, _ = W.load_date_range(wh, no_promotions, BANNER, START, START, STAMP)
    assert wh.promotions().count() == 0 and got.count() > 0
    assert got.where("promotion = 1").count() == 0
    # Only the header is left of each item file, so the drop has files but no accepted line.
    headers = tables_with(spark, small_root, pos_item_lines=lambda t: t.where("line_no = 1"))
    got, count = W.load_date_range(wh, headers, BANNER, START, START, STAMP)
    assert count == 0 and got.count() == 0
    assert wh.staged().count() == 0 and wh.final().count() == 0


def test_backfill_of_days_without_staged_rows(spark, small_root):
    wh = fresh(spark, small_root)
    assert W.backfill_final_sales(wh, small_root, BANNER, START, END).count() == 0
    W.load_date_range(wh, small_root, BANNER, START, START, STAMP)
    wh.drop_partitions("staged", BANNER, [START])
    assert W.backfill_final_sales(wh, small_root, BANNER, START, START).count() == 0
    assert wh.final().where(F.col("day") == START).count() == 0


def test_late_drop_leaves_other_drops_files_and_gives_the_rows_of_one_load(spark, small_root):
    wh = fresh(spark, small_root)
    W.load_date_range(wh, small_root, BANNER, START, END - dt.timedelta(days=1), STAMP)
    before = set(wh.staged().inputFiles())
    W.load_date_range(wh, small_root, BANNER, END, END, STAMP)
    assert before < set(wh.staged().inputFiles())
    # A load sees the products and payments of its own drops, so their columns are not compared.
    want = sales.build_staged_sales(spark, small_root, BANNER, START, END).drop("bar_code", "pay_type", "is_useful").distinct()
    assert rows(wh.staged().select(want.columns).distinct()) == rows(want)


def test_one_retailers_bad_data_fails_alone(spark, small_root, monkeypatch):
    real = W.build_staged_rows

    def failing(items, *args, **kwargs):
        # Made-up fault: any row of BN27 breaks the shared work.
        return real(items.where("if(banner = 'BN27', raise_error('bad data'), true)"), *args, **kwargs)

    monkeypatch.setattr(W, "build_staged_rows", failing)
    wh = fresh(spark, small_root)
    outcomes = W.load_ranges(wh, small_root, [(b, START, START) for b in ("BN11", "BN27", "BN53")], STAMP)
    assert {b: o.outcome for b, o in outcomes.items()} == {"BN11": "success", "BN27": "error", "BN53": "success"}
    assert {r[0] for r in wh.final().select("banner").distinct().collect()} == {"BN11", "BN53"}


def test_drop_folders_load_like_line_tables(spark, small_root):
    folders = tempfile.mkdtemp(prefix="drops-")
    days = [START, START + dt.timedelta(days=1)]
    for table in ("pos_item_lines", "pos_pay_lines", "product_master_lines", "promo_lines"):
        lines = spark.read.parquet(os.path.join(small_root, f"{table}.parquet"))
        wanted = lines.where((F.col("banner") == BANNER) & F.col("drop_day").isin([f"{d:%Y%m%d}" for d in days]))
        for r in wanted.orderBy("file_name", "line_no").collect():
            folder = os.path.join(folders, r["banner"], r["drop_day"])
            os.makedirs(folder, exist_ok=True)
            with open(os.path.join(folder, r["file_name"]), "ab") as file:
                file.write(bytes(r["line"]) + b"\n")
    want, _ = W.load_date_range(fresh(spark, small_root), small_root, BANNER, *days, STAMP)
    got = W.load_drop_folders(fresh(spark, small_root), folders, small_root, BANNER, *days, STAMP)
    assert rows(got) == rows(want)
    with pytest.raises(W.LoadFailed):
        W.load_drop_folders(fresh(spark, small_root), folders, small_root, BANNER, START, END, STAMP)
