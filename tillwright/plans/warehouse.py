"""Warehouse tables and the load jobs that maintain them.

A warehouse is a folder of four Parquet tables:

* ``staged``     - staged sales, partitioned by ``(day, banner, drop_day)``;
* ``promotions`` - the current promotion snapshot, partitioned by retailer;
* ``final``      - final sales, partitioned by ``(day, banner)``;
* ``ledger``     - the append-only run ledger.

Reloads are idempotent. A load of drops ``[start, end]`` replaces the staged
partitions of these drops, then rebuilds the final partitions of every trade
day they touch, now or in their previous load. Each row is written once, with
dynamic partition overwrite, which replaces only the partitions present; one
that gets no more rows is emptied. The success event is appended last, so a
load that stops midway leaves an open error that the next catch-up resumes from.
"""

from __future__ import annotations

import datetime as dt
import re
import socket
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import ledger as ledger_ops
from tillwright.operators.enrich import STAGED_COLUMNS, build_final_rows, build_staged_rows
from tillwright.operators.promotions import PROMOTION_COLUMNS
from tillwright.plans.ledger_jobs import read_ledger
from tillwright.operators.items import clean_sale_items
from tillwright.operators.payments import clean_payments
from tillwright.operators.products import clean_products
from tillwright.operators.promotions import normalize_promotions
from tillwright.plans.sales import RANGE_SCOPE, dimension_maps
from tillwright.plans.scope import (
    MissingDropError,
    as_date,
    days_between,
    default_scope,
    in_spans,
    latest_drop_day,
    missing_drops_by_retailer,
    on_days,
    ymd,
)
from tillwright.sources.decode import decode_lines
from tillwright.sources.drop_folders import folder_source
from tillwright.sources.line_tables import read_feed_lines

STAGED_SCHEMA = (
    "bar_code string, flow_no string, banner_code string, retailer_shop_code string, good_code string, "
    "trade_date_time string, trade_date_timestamp bigint, card_code string, quantity decimal(18,3), "
    "price decimal(18,2), amount decimal(18,2), pay_type string, is_useful int, "
    "file_name string, line_no bigint, day date, banner string, drop_day date"
)
FINAL_SCHEMA = (
    "product_code string, bar_code string, flow_no string, banner_code string, shop_code string, "
    "retailer_shop_code string, good_code string, trade_date_time string, card_code string, "
    "quantity decimal(18,3), price decimal(18,2), amount decimal(18,2), pay_type string, promotion int, "
    "promotion_code string, promotion_type string, day date, banner string"
)
PROMOTION_SCHEMA = (
    "promotion_code string, promotion_good_id string, promotion_shop_id string, promotion_type string, "
    "promotion_start bigint, promotion_end bigint, promotion_banner string, promotion_banner_code string"
)
LEDGER_SCHEMA = (", ".join(f"{c} string" for c in ledger_ops.LEDGER_COLUMNS))

# Staged rows are also parted by drop, so loading a drop again leaves other drops' files alone.
STAGED_PARTITIONS = ("day", "banner", "drop_day")
SALES_PARTITIONS = ("day", "banner")
PROMOTION_PARTITIONS = ("promotion_banner_code",)


class LoadFailed(RuntimeError):
    """A range load failed; its error event is already in the ledger."""


class LoadInterrupted(RuntimeError):
    """A load stopped on request after its staged write (used for recovery drills)."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``.

    Only a local session may leave it out; a folder under its catalog
    warehouse (``spark.sql.warehouse.dir``) is then registered instead.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tillwright_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_warehouse_path(spark: SparkSession) -> str:
    """A fresh warehouse folder inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/warehouse-{uuid.uuid4().hex[:12]}"


@dataclass
class RunStamp:
    """Who writes ledger events: host address, host name and worker label."""

    host_address: str
    hostname: str
    worker: str = "tillwright"

    @classmethod
    def local(cls, worker: str = "tillwright") -> "RunStamp":
        name = socket.gethostname()
        try:
            address = socket.gethostbyname(name)
        except OSError:
            address = "127.0.0.1"
        return cls(address, name, worker)


class Warehouse:
    """The four tables under ``path`` and the writes that keep them consistent."""

    def __init__(self, spark: SparkSession, path: str, zone: str = DEFAULT_ZONE):
        self.spark = spark
        self.path = path.rstrip("/")
        self.zone = zone
        shared_folder(spark)

    # -- reading -----------------------------------------------------------

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def staged(self) -> DataFrame:
        return self._read("staged", STAGED_SCHEMA)

    def final(self) -> DataFrame:
        return self._read("final", FINAL_SCHEMA)

    def promotions(self) -> DataFrame:
        return self._read("promotions", PROMOTION_SCHEMA)

    def ledger(self) -> DataFrame:
        return self._read("ledger", LEDGER_SCHEMA)

    def _written(self, table: DataFrame) -> bool:
        """Whether a table read by :meth:`_read` has files."""
        return bool(table.inputFiles())

    # -- writing -----------------------------------------------------------

    def _partition_files(
        self, name: str, schema: str, partitions: tuple[str, ...], scope: Column
    ) -> set[tuple[tuple, str]]:
        """Partition values and name of each file with rows in the partitions in ``scope``."""
        table = self._read(name, schema)
        if not self._written(table):
            return set()
        found = table.where(scope).select(*partitions, F.col("_metadata.file_name").alias("file")).distinct()
        return {(tuple(row[p] for p in partitions), row["file"]) for row in found.collect()}

    def _overwrite_partitions(
        self, name: str, rows: DataFrame, schema: str, partitions: tuple[str, ...], scope: Column
    ) -> None:
        """Replace the partitions in ``scope`` of table ``name`` with ``rows``, which must not be read from it.

        ``scope`` is a condition on the partition columns. A partition that
        gets no row, and so keeps its old files, is emptied.
        """
        old = self._partition_files(name, schema, partitions, scope)
        self._replace(name, rows.select(*StructType.fromDDL(schema).fieldNames()).hint("rebalance", *partitions), partitions)
        left = old & self._partition_files(name, schema, partitions, scope) if old else ()
        self._empty(name, schema, partitions, {part for part, _ in left})

    def _replace(self, name: str, rows: DataFrame, partitions: tuple[str, ...]) -> None:
        """Write ``rows`` in place of the partitions that they fall in."""
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions)
            .parquet(f"{self.path}/{name}")
        )

    def _empty(self, name: str, schema: str, partitions: tuple[str, ...], values: Iterable[tuple]) -> None:
        """Leave the given partitions without rows."""
        values = sorted(values)
        if not values:
            return
        target = f"{self.path}/{name}"
        data_fields = StructType([f for f in StructType.fromDDL(schema).fields if f.name not in partitions])
        for part in values:
            folder = "/".join(f"{p}={_partition_text(v)}" for p, v in zip(partitions, part))
            self.spark.createDataFrame([], data_fields).write.mode("overwrite").parquet(f"{target}/{folder}")

    def drop_partitions(self, name: str, banner: str, days: list[dt.date]) -> None:
        """Empty the partitions of a retailer's trade days in the staged or final table."""
        schema, partitions = {
            "staged": (STAGED_SCHEMA, STAGED_PARTITIONS), "final": (FINAL_SCHEMA, SALES_PARTITIONS)
        }[name]
        scope = (F.col("banner") == banner) & F.col("day").isin(days)
        self._empty(name, schema, partitions, {part for part, _ in self._partition_files(name, schema, partitions, scope)})

    def register_tables(self, database: str) -> list[str]:
        """Register the four tables in the session catalog under ``database``.

        Tables are external Parquet tables over this warehouse's folders;
        their partitions are recovered from the folder layout (run again after
        loads add partitions). Returns the table names. Tables not written
        yet are skipped.
        """
        if not database.replace("_", "").isalnum():
            raise ValueError(f"unexpected database name {database!r}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        names = []
        for name, frame in (("staged", self.staged), ("final", self.final),
                            ("promotions", self.promotions), ("ledger", self.ledger)):
            if not frame().inputFiles():
                continue
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} USING parquet LOCATION '{self.path}/{name}'"
            )
            if name != "ledger":
                self.spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")
            names.append(f"{database}.{name}")
        return names

    def append_ledger(self, events: DataFrame) -> None:
        events.select(*ledger_ops.LEDGER_COLUMNS).write.mode("append").parquet(f"{self.path}/ledger")

    def seed_ledger(self, ledger: DataFrame) -> None:
        """Start this warehouse's ledger from an existing ledger's rows."""
        ledger.select(*ledger_ops.LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/ledger")


# Characters that partition folders hold as a percent sign and two hexadecimal digits.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{[\]^]""")


def _partition_text(value) -> str:
    """A partition value as Spark writes it in folder names."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    return _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", text)


def ledger_events(
    spark: SparkSession,
    events: list[tuple[str, str, str, str, str | None]],
    stamp: RunStamp,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Ledger rows for ``(banner, data_day, log_level, msg, range_start)`` events, stamped now."""
    now = dt.datetime.now(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")
    rows = [
        (day, banner, msg, level, now, stamp.host_address, stamp.hostname, ledger_ops.ETL_LOG_TYPE, stamp.worker, start)
        for banner, day, level, msg, start in events
    ]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def write_ledger_events(
    warehouse: Warehouse,
    events: DataFrame,
    stamp: RunStamp,
    enabled: bool = True,
) -> DataFrame:
    """Append events (``banner, data_day, log_level, msg, range_start``) to the ledger.

    Each row is stamped with the writing time (local text in the warehouse
    zone), host, worker and log type 1. Nothing is written when disabled.
    Returns the appended rows.
    """
    now = dt.datetime.now(ZoneInfo(warehouse.zone)).strftime("%Y-%m-%d %H:%M:%S")
    rows = events.select(
        F.col("data_day"),
        F.col("banner"),
        F.col("msg"),
        F.col("log_level"),
        F.lit(now).alias("timestamp"),
        F.lit(stamp.host_address).alias("host_address"),
        F.lit(stamp.hostname).alias("hostname"),
        F.lit(ledger_ops.ETL_LOG_TYPE).alias("log_type"),
        F.lit(stamp.worker).alias("worker"),
        F.col("range_start"),
    )
    if not enabled:
        return rows.where(F.lit(False))
    rows = rows.checkpoint()
    warehouse.append_ledger(rows)
    return rows


# Raw lines of a feed: from the line tables, or from drop folders.
LineSource = Callable[[str], DataFrame]


def refresh_snapshots(warehouse: Warehouse, source: LineSource, snapshots: list[tuple[str, dt.date]]) -> None:
    """Replace each retailer's promotions partition with the snapshot of its given drop."""
    if not snapshots:
        return
    spans = [(banner, day, day) for banner, day in snapshots]
    decoded = decode_lines(source("promotions").where(in_spans(spans)), "promotions")
    rows = normalize_promotions(decoded, False, warehouse.zone).select(*PROMOTION_COLUMNS)
    scope = F.col("promotion_banner_code").isin([banner for banner, _ in snapshots])
    warehouse._overwrite_partitions("promotions", rows, PROMOTION_SCHEMA, PROMOTION_PARTITIONS, scope)


def refresh_promotions(warehouse: Warehouse, root: str, banner: str, day) -> DataFrame:
    """Replace the retailer's promotions partition with the snapshot of drop ``day``."""
    refresh_snapshots(warehouse, partial(read_feed_lines, warehouse.spark, root), [(banner, as_date(day))])
    return warehouse.promotions().where(F.col("promotion_banner_code") == banner)


def _rebuild_final(warehouse: Warehouse, root: str, days_by_banner: dict[str, list[dt.date]]) -> None:
    """Recompute the final partitions of the given retailers' days from all their staged rows."""
    days_by_banner = {b: d for b, d in days_by_banner.items() if d}
    if not days_by_banner:
        return
    staged = warehouse.staged().where(on_days(days_by_banner) & (F.col("is_useful") == 1))
    product_map, shop_map = dimension_maps(warehouse.spark, root)
    promotions = (
        warehouse.promotions()
        .where(F.col("promotion_banner_code").isin(list(days_by_banner)))
        .withColumnRenamed("promotion_banner", "banner")
    )
    rows = build_final_rows(staged.select(*STAGED_COLUMNS), product_map, shop_map, promotions, RANGE_SCOPE)
    warehouse._overwrite_partitions("final", rows, FINAL_SCHEMA, SALES_PARTITIONS, on_days(days_by_banner))


def _final_rows_of(warehouse: Warehouse, banner: str, days: list[dt.date]) -> DataFrame:
    final = warehouse.final().where(F.col("banner") == banner)
    return final.where(F.col("day").isin(days)) if days else final.where(F.lit(False))


@dataclass
class LoadOutcome:
    """What a range load did for one retailer."""

    banner: str
    start: dt.date
    end: dt.date
    outcome: str
    staged_rows: int | None = None
    days: list[dt.date] = field(default_factory=list)
    error: str | None = None


def load_ranges(
    warehouse: Warehouse,
    root: str,
    ranges: list[tuple[str, object, object]],
    stamp: RunStamp | None = None,
    logging_enabled: bool = True,
    stop_after_staged: bool = False,
    source: LineSource | None = None,
) -> dict[str, LoadOutcome]:
    """Load several retailers' drop ranges (one range per retailer) in one set of Spark jobs.

    Each retailer is loaded exactly as :func:`load_date_range` would: its
    drops' staged rows replace those of an earlier load of the same drops
    in every trade day they touch, its promotions partition becomes its
    last drop's snapshot, and its touched final days are rebuilt. The
    retailers share the scans, joins and writes (their partitions are
    disjoint), so a catch-up over many retailers costs one load, not one
    per retailer. A retailer whose range lacks an item or payment file fails
    alone, before anything is written for it. After an error in the shared work
    each half of the retailers is loaded by itself, until only those at fault fail. Each outcome
    is logged in the ledger. ``source`` gives the raw lines of a feed, by default
    those of the line tables in ``root``.
    """
    spark = warehouse.spark
    source = source or partial(read_feed_lines, spark, root)
    stamp = stamp or RunStamp.local()
    spans = [(b, as_date(s), as_date(e)) for b, s, e in ranges]
    outcomes = {b: LoadOutcome(b, s, e, "skipped", 0) for b, s, e in spans if s > e}
    spans = [(b, s, e) for b, s, e in spans if s <= e]
    events: list[tuple[str, str, str, str, str]] = []

    def log(now: list, banner: str, level: str, day: dt.date, msg: str, start: dt.date) -> None:
        now.append((banner, ymd(day), level, msg, ymd(start)))

    def flush(batch: list) -> None:
        if logging_enabled and batch:
            warehouse.append_ledger(ledger_events(spark, batch, stamp, warehouse.zone))

    missing = missing_drops_by_retailer(source, spans)
    failed_now: list = []
    for banner, start, end in spans:
        if banner in missing:
            error = str(MissingDropError(banner, missing[banner]))
            outcomes[banner] = LoadOutcome(banner, start, end, "error", error=error)
            log(failed_now, banner, ledger_ops.ERROR, start, f"load failed: {error}", start)
    flush(failed_now)
    spans = [span for span in spans if span[0] not in missing]
    if not spans:
        return outcomes
    try:
        zone = warehouse.zone
        items = clean_sale_items(decode_lines(source("items").where(in_spans(spans)), "items"), zone)
        payments = clean_payments(decode_lines(source("payments").where(in_spans(spans)), "payments"))
        last_drops = [(b, e, e) for b, _, e in spans]
        products = clean_products(decode_lines(source("products").where(in_spans(last_drops)), "products"))
        new = build_staged_rows(items, payments, products, RANGE_SCOPE, lineage=True)
        drop_test = in_spans(spans, text=False)
        previous = warehouse._partition_files("staged", STAGED_SCHEMA, STAGED_PARTITIONS, drop_test)
        warehouse._overwrite_partitions("staged", new, STAGED_SCHEMA, STAGED_PARTITIONS, drop_test)
        per_day = warehouse.staged().where(drop_test).groupBy("banner", "day").count().collect()
        days_by_banner: dict[str, set] = {b: set() for b, _, _ in spans}
        for day, banner in [(day, banner) for (day, banner, _), _ in previous] + [(r["day"], r["banner"]) for r in per_day]:
            if day is not None:
                days_by_banner[banner].add(day)
        days_by_banner = {b: sorted(d) for b, d in days_by_banner.items()}
        counts = {b: 0 for b, _, _ in spans}
        for row in per_day:
            counts[row["banner"]] += row["count"]
        infos: list = []
        for banner, start, end in spans:
            log(infos, banner, ledger_ops.INFO, end, f"staged rows: {counts[banner]}", start)
        flush(infos)
        if stop_after_staged:
            raise LoadInterrupted("load stopped after the staged write")
        refresh_snapshots(warehouse, source, [(b, e) for b, _, e in spans])
        _rebuild_final(warehouse, root, days_by_banner)
        successes: list = []
        for banner, start, end in spans:
            log(successes, banner, ledger_ops.SUCCESS, end, f"loaded {ymd(start)}-{ymd(end)}", start)
            outcomes[banner] = LoadOutcome(banner, start, end, "success", counts[banner], days_by_banner[banner])
        flush(successes)
    except Exception as exc:
        if len(spans) > 1:
            half = len(spans) // 2
            for part in (spans[:half], spans[half:]):
                outcomes |= load_ranges(warehouse, root, part, stamp, logging_enabled, stop_after_staged, source)
            return outcomes
        errors: list = []
        for banner, start, end in spans:
            message = f"{type(exc).__name__}: {exc}"
            log(errors, banner, ledger_ops.ERROR, start, f"load failed: {message}", start)
            outcomes[banner] = LoadOutcome(banner, start, end, "error", error=message)
        flush(errors)
    return outcomes


def load_date_range(
    warehouse: Warehouse,
    root: str,
    banner: str,
    start,
    end,
    stamp: RunStamp | None = None,
    logging_enabled: bool = True,
    stop_after_staged: bool = False,
    source: LineSource | None = None,
) -> tuple[DataFrame, int]:
    """Load one retailer's drops ``[start, end]`` into the staged, promotion and final tables.

    Returns the final rows of the touched trade days and the staged row
    count. Raises :class:`LoadFailed` (after logging an error under
    ``start``) when a day lacks the retailer's item or payment file, in
    which case nothing is written. ``stop_after_staged`` stops the load after
    its staged write, as a crash there would, for recovery drills. A range
    whose start is after its end changes nothing. The returned rows read the
    final table's files as they are now: use them before a later load
    rewrites the same partitions.
    """
    outcome = load_ranges(
        warehouse, root, [(banner, start, end)], stamp, logging_enabled, stop_after_staged, source
    )[banner]
    if outcome.outcome == "error":
        raise LoadFailed(outcome.error)
    return _final_rows_of(warehouse, banner, outcome.days), outcome.staged_rows


def load_drop_folders(
    warehouse: Warehouse, folders: str, root: str, banner: str, start, end, stamp: RunStamp | None = None
) -> DataFrame:
    """As :func:`load_date_range`, with the lines of the files in ``<folders>/<banner>/<yyyyMMdd>/``.

    The product and shop maps still come from ``root``. A missing folder counts
    as missing files. Returns the final rows of the touched trade days.
    """
    source = folder_source(warehouse.spark, folders, banner, days_between(as_date(start), as_date(end)))
    return load_date_range(warehouse, root, banner, start, end, stamp, source=source)[0]


def backfill_final_sales(warehouse: Warehouse, root: str, banner: str, start, end) -> DataFrame:
    """Rebuild the retailer's final partitions for trade days ``[start, end]`` from the staged table.

    Partitions in range are replaced (emptied when no staged row remains);
    no ledger event is written.
    """
    days = days_between(as_date(start), as_date(end))
    _rebuild_final(warehouse, root, {banner: days})
    return _final_rows_of(warehouse, banner, days)


def pending_ranges(warehouse: Warehouse, as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Each retailer's pending range from the warehouse ledger (one row per retailer)."""
    latest = ledger_ops.ledger_latest_days(ledger_ops.ledger_resolve_errors(warehouse.ledger()))
    pending = ledger_ops.ledger_pending_range(latest, F.lit(as_of).cast("date"))
    return [(r["banner"], r["range_start"], r["range_end"]) for r in pending.orderBy("banner").collect()]


def load_incremental(warehouse: Warehouse, root: str, as_of, stamp: RunStamp | None = None) -> DataFrame:
    """Load every retailer's pending range; one retailer failing does not stop the others."""
    ranges = pending_ranges(warehouse, as_date(as_of))
    outcomes = load_ranges(warehouse, root, ranges, stamp)
    results = [(b, s, e, outcomes[b].outcome, outcomes[b].staged_rows if outcomes[b].outcome == "success" else None)
               for b, s, e in ranges]
    schema = "banner string, range_start date, range_end date, outcome string, staged_rows bigint"
    return warehouse.spark.createDataFrame(results, schema)


def catch_up_until_current(warehouse: Warehouse, root: str, as_of, stamp: RunStamp | None = None) -> DataFrame:
    """Load pending days one at a time per retailer, re-reading the ledger after each round.

    Each round loads every pending retailer's first pending day together;
    a retailer stops at its first failed day while the others go on.
    """
    as_of = as_date(as_of)
    failed: set[str] = set()
    results = []
    while True:
        todo = [(b, s, s) for b, s, _ in pending_ranges(warehouse, as_of) if b not in failed]
        if not todo:
            break
        outcomes = load_ranges(warehouse, root, todo, stamp)
        for banner, day, _ in todo:
            outcome = outcomes[banner]
            if outcome.outcome == "success":
                results.append((banner, day, "success", outcome.staged_rows))
            else:
                failed.add(banner)
                results.append((banner, day, "error", None))
    schema = "banner string, day date, outcome string, staged_rows bigint"
    return warehouse.spark.createDataFrame(results, schema)


# -- jobs over a folder of drop tables, each in a fresh warehouse -----------


def _fresh(spark: SparkSession, root: str, warehouse: str | None, seed_ledger: bool = True) -> Warehouse:
    wh = Warehouse(spark, warehouse or new_warehouse_path(spark))
    if seed_ledger and warehouse is None:
        wh.seed_ledger(read_ledger(spark, root))
    return wh


def load_date_range_job(
    spark: SparkSession, root: str, banner=None, start=None, end=None, warehouse: str | None = None
) -> DataFrame:
    """Load a retailer's range (default: first retailer, whole span) into a warehouse."""
    banner, start, end = default_scope(spark, root, banner, start, end)
    rows, _ = load_date_range(_fresh(spark, root, warehouse), root, banner, start, end)
    return rows


def refresh_promotions_job(spark: SparkSession, root: str, banner=None, day=None, warehouse: str | None = None):
    """Set a retailer's promotions partition to a drop's snapshot (default: its latest drop)."""
    banner, _, end = default_scope(spark, root, banner, None, day)
    return refresh_promotions(_fresh(spark, root, warehouse, False), root, banner, day or end)


def backfill_final_sales_job(
    spark: SparkSession, root: str, banner=None, start=None, end=None, warehouse: str | None = None
) -> DataFrame:
    """Load a retailer's whole span, then rebuild its final sales for the range's trade days."""
    banner, first, last = default_scope(spark, root, banner, None, None)
    wh = _fresh(spark, root, warehouse)
    if warehouse is None:
        load_date_range(wh, root, banner, first, last)
    return backfill_final_sales(wh, root, banner, as_date(start) or first, as_date(end) or last)


def merge_late_sale_lines_job(
    spark: SparkSession, root: str, banner=None, day=None, warehouse: str | None = None
) -> DataFrame:
    """Load drop ``day`` (default: the retailer's latest) over the earlier drops already loaded.

    In a fresh warehouse the retailer's earlier drops are loaded first.
    """
    banner, first, last = default_scope(spark, root, banner, None, None)
    day = as_date(day) or last
    wh = _fresh(spark, root, warehouse)
    if warehouse is None and first < day:
        load_date_range(wh, root, banner, first, day - dt.timedelta(days=1))
    rows, _ = load_date_range(wh, root, banner, day, day)
    return rows


def _default_as_of(spark: SparkSession, root: str, as_of) -> dt.date:
    return as_date(as_of) or latest_drop_day(spark, root) + dt.timedelta(days=1)


def load_incremental_job(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Catch every retailer up from the run ledger (default ``as_of``: day after the latest drop)."""
    return load_incremental(_fresh(spark, root, warehouse), root, _default_as_of(spark, root, as_of))


def catch_up_until_current_job(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Day-by-day catch-up of every retailer from the run ledger."""
    return catch_up_until_current(_fresh(spark, root, warehouse), root, _default_as_of(spark, root, as_of))


def restart_failed_load_job(
    spark: SparkSession, root: str, banner=None, start=None, end=None, warehouse: str | None = None
) -> DataFrame:
    """Recovery drill: a range load stops after its staged write; the next catch-up repairs it.

    Returns the retailer's final rows of the touched trade days afterwards.
    """
    banner, start, end = default_scope(spark, root, banner, start, end)
    wh = _fresh(spark, root, warehouse)
    try:
        load_date_range(wh, root, banner, start, end, stop_after_staged=True)
    except LoadFailed:
        pass
    load_incremental(wh, root, end + dt.timedelta(days=1))
    touched = [r[0] for r in wh.staged().where(F.col("banner") == banner).select("day").distinct().collect()]
    return _final_rows_of(wh, banner, touched)


def write_ledger_events_job(
    spark: SparkSession, root: str, enabled: bool = True, warehouse: str | None = None
) -> DataFrame:
    """Append one info event per retailer of the ledger, under its latest ledger day."""
    wh = _fresh(spark, root, warehouse)
    events = (
        read_ledger(spark, root)
        .groupBy("banner")
        .agg(F.max("data_day").alias("data_day"))
        .select(
            "banner",
            "data_day",
            F.lit(ledger_ops.INFO).alias("log_level"),
            F.lit("ledger check").alias("msg"),
            F.col("data_day").alias("range_start"),
        )
    )
    return write_ledger_events(wh, events, RunStamp.local(), enabled)
