"""Load each retailer's drop as soon as its item and payment files have landed.

Every batch lands its lines first (see :class:`~tillwright.streaming.landing.Landing`).
Then the drops it touched that now have both files are loaded, each as a daily
load of its own, however many retailers and days they are, in one set of jobs.
The tables end as if the complete drops had been loaded in day order: a trade
day's final sales use the promotions of the last drop that reaches that day,
whichever drop landed last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import ledger as ledger_ops
from tillwright.operators.enrich import STAGED_COLUMNS, build_final_rows, build_staged_rows
from tillwright.operators.items import clean_sale_items
from tillwright.operators.payments import clean_payments
from tillwright.operators.products import clean_products
from tillwright.operators.promotions import normalize_promotions
from tillwright.plans.ledger_jobs import read_ledger
from tillwright.plans.sales import DAILY_SCOPE, dimension_maps
from tillwright.plans.scope import as_date, on_days, ymd
from tillwright.plans.warehouse import (
    FINAL_SCHEMA,
    SALES_PARTITIONS,
    STAGED_PARTITIONS,
    STAGED_SCHEMA,
    LineSource,
    RunStamp,
    Warehouse,
    ledger_events,
    new_warehouse_path,
    refresh_snapshots,
)
from tillwright.sources.decode import decode_lines
from tillwright.sources.line_tables import FEEDS
from tillwright.streaming.landing import Landing, feed_source, run_landing_stream

Days = dict[str, list[dt.date]]
COVERED_SCHEMA = "banner string, first date, last date"


def _by_banner(rows: DataFrame) -> Days:
    """Collect ``(banner, day)`` rows, of which there are few."""
    days: dict[str, set] = {}
    for banner, day in rows.distinct().collect():
        days.setdefault(banner, set()).add(as_date(day))
    return {banner: sorted(own) for banner, own in sorted(days.items())}


def load_drops(
    warehouse: Warehouse, source: LineSource, root: str, drops: Days, latest: dict[str, dt.date], stamp: RunStamp
) -> None:
    """Load each drop by itself and log it; ``latest`` is each retailer's latest drop to be loaded so far.

    A retailer whose load fails has its drops logged as errors; the others go on.
    """
    if not drops:
        return
    try:
        counts = _load_together(warehouse, source, root, drops, latest)
    except Exception as exc:
        banners = list(drops)
        if len(banners) > 1:
            half = len(banners) // 2
            for part in (banners[:half], banners[half:]):
                load_drops(warehouse, source, root, {b: drops[b] for b in part}, latest, stamp)
            return
        message = f"load failed: {type(exc).__name__}: {exc}"
        events = [(b, ymd(d), ledger_ops.ERROR, message, ymd(d)) for b, days in drops.items() for d in days]
    else:
        events = [
            (b, ymd(d), level, message, ymd(d))
            for b, days in drops.items() for d in days
            for level, message in (
                (ledger_ops.INFO, f"staged rows: {counts.get((b, d), 0)}"), (ledger_ops.SUCCESS, f"loaded {ymd(d)}-{ymd(d)}")
            )
        ]
    warehouse.append_ledger(ledger_events(warehouse.spark, events, stamp, warehouse.zone))


def _load_together(
    warehouse: Warehouse, source: LineSource, root: str, drops: Days, latest: dict[str, dt.date]
) -> dict[tuple[str, dt.date], int]:
    """Write the drops' staged rows, promotions and touched final days. Returns the staged rows of each drop."""
    lines = lambda feed, days: decode_lines(source(feed).where(on_days(days, "drop_day", text=True)), feed)
    items = clean_sale_items(lines("items", drops), warehouse.zone)
    staged = build_staged_rows(
        items, clean_payments(lines("payments", drops)), clean_products(lines("products", drops)), DAILY_SCOPE, lineage=True
    )
    own = on_days(drops, "drop_day")
    touched = {part[:2] for part, _ in warehouse._partition_files("staged", STAGED_SCHEMA, STAGED_PARTITIONS, own)}
    warehouse._overwrite_partitions("staged", staged, STAGED_SCHEMA, STAGED_PARTITIONS, own)
    counts: dict[tuple[str, dt.date], int] = {}
    for row in warehouse.staged().where(own).groupBy("banner", "drop_day", "day").count().collect():
        touched.add((row["day"], row["banner"]))
        key = row["banner"], row["drop_day"]
        counts[key] = counts.get(key, 0) + row["count"]

    refresh_snapshots(warehouse, source, [(b, latest[b]) for b in drops if latest[b] in drops[b]])

    days: Days = {}
    for day, banner in sorted(touched):
        days.setdefault(banner, []).append(day)
    if days:
        affected = warehouse.staged().where(on_days(days))
        # The last drop that reaches each trade day: a row for each day touched.
        last = affected.groupBy("banner", "day").agg(F.max("drop_day").alias("last_drop"))
        promotions = normalize_promotions(lines("promotions", _by_banner(last.select("banner", "last_drop"))), False, warehouse.zone)
        paid = affected.where("is_useful = 1").select(*STAGED_COLUMNS).join(F.broadcast(last), ["banner", "day"])
        product_map, shop_map = dimension_maps(warehouse.spark, root)
        final = build_final_rows(paid.withColumnRenamed("last_drop", "drop_day"), product_map, shop_map, promotions, DAILY_SCOPE)
        warehouse._overwrite_partitions("final", final, FINAL_SCHEMA, SALES_PARTITIONS, on_days(days))
    return counts


def covered_at_first_start(warehouse: Warehouse, path: str) -> DataFrame:
    """Spans of days that successes in the ledger covered when the stream first started, kept in ``path``."""
    spark = warehouse.spark
    read = lambda: spark.read.schema(COVERED_SCHEMA).parquet(path)
    try:
        complete = not read().where("banner IS NULL").isEmpty()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        complete = False
    if not complete:
        # A success without a first day covers all days before it.
        first = F.when(F.col("range_start").isNull(), F.lit("0001-01-01").cast("date")).otherwise(ledger_ops.ledger_date(F.col("range_start")))
        spans = warehouse.ledger().where(F.col("log_level") == ledger_ops.SUCCESS).select("banner", first.alias("first"), ledger_ops.ledger_date(F.col("data_day")).alias("last"))
        # A last row without a retailer shows that the table was written to its end.
        end = spark.createDataFrame([(None, None, None)], COVERED_SCHEMA)
        spans.where("banner IS NOT NULL").unionByName(end).coalesce(1).write.mode("overwrite").parquet(path)
    return read().where("banner IS NOT NULL")


def _uncovered(drops: DataFrame, covered: DataFrame) -> DataFrame:
    """Drops ``(banner, day)`` that no span covers."""
    spans = covered.withColumnRenamed("banner", "own")
    return drops.join(spans, (F.col("banner") == F.col("own")) & F.col("day").between(F.col("first"), F.col("last")), "left_anti")


def start_catch_up_ledger(
    spark: SparkSession,
    sources: dict[str, str],
    warehouse: Warehouse,
    root: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    stamp: RunStamp | None = None,
):
    """Start the stream that loads drops into ``warehouse`` once they have both files.

    Days that the ledger shows as loaded at the first start are left out. If
    more of a loaded drop lands, it is loaded again. A drop without both files
    waits and holds up no other. The maps come from ``root``. The landing and
    checkpoint folders keep the progress: start again with both to go on.
    """
    land, stamp = Landing(spark, landing), stamp or RunStamp.local()
    covered = covered_at_first_start(warehouse, f"{landing.rstrip('/')}_covered")

    def load(keys: DataFrame, batch_id: int) -> None:
        files = land.drops().where("named AND feed IN ('items', 'payments')")
        complete = files.groupBy("banner", F.to_date("drop_day", "yyyyMMdd").alias("day")).agg(F.count_distinct("feed").alias("feeds"))
        due = _uncovered(complete.where("feeds = 2").select("banner", "day"), covered)
        latest = {r["banner"]: r["day"] for r in due.groupBy("banner").agg(F.max("day").alias("day")).collect()}
        touched = keys.select("banner", F.to_date("drop_day", "yyyyMMdd").alias("day"))
        load_drops(warehouse, land.lines, root, _by_banner(due.join(touched, ["banner", "day"], "left_semi")), latest, stamp)

    return run_landing_stream(spark, sources, land, checkpoint, load, available_now, files_per_trigger)


def loaded_drops(warehouse: Warehouse, landing: str) -> DataFrame:
    """Drops that the stream has loaded, with their staged rows: ``(banner, day, staged_rows)``."""
    covered = covered_at_first_start(warehouse, f"{landing.rstrip('/')}_covered")
    successes = warehouse.ledger().where(F.col("log_level") == ledger_ops.SUCCESS)
    drops = successes.select("banner", ledger_ops.ledger_date(F.col("data_day")).alias("day")).distinct()
    rows = warehouse.staged().groupBy("banner", F.col("drop_day").alias("day")).agg(F.count(F.lit(1)).alias("staged_rows"))
    found = _uncovered(drops, covered).join(rows, ["banner", "day"], "left")
    return found.select("banner", "day", F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"))


def stream_catch_up_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every drop of the line tables in ``root`` that their ledger doesn't cover, in a fresh warehouse."""
    path = new_warehouse_path(spark)
    warehouse, landing = Warehouse(spark, path), f"{path}-landing"
    warehouse.seed_ledger(read_ledger(spark, root))
    query = start_catch_up_ledger(
        spark, {feed: feed_source(root, feed) for feed in FEEDS}, warehouse, root, landing, f"{path}-checkpoint"
    )
    query.awaitTermination()
    return loaded_drops(warehouse, landing)
