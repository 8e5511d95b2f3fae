"""Take wrongly delivered drops back out of the warehouse, and load a retailer's whole history in one pass.

Both leave the tables as loads of single drops, one after another, would: a
trade day's final rows then carry the promotions of the latest drop that has
staged rows of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import ledger as ledger_ops
from tillwright.operators.enrich import build_final_rows, build_staged_rows
from tillwright.operators.items import clean_sale_items
from tillwright.operators.payments import clean_payments
from tillwright.operators.products import clean_products
from tillwright.operators.promotions import normalize_promotions
from tillwright.plans.feeds import decoded
from tillwright.plans.sales import DAILY_SCOPE, dimension_maps
from tillwright.plans.scope import as_date, days_between, default_scope, missing_drop_days, on_days, ymd
from tillwright.plans.warehouse import (
    FINAL_SCHEMA,
    PROMOTION_PARTITIONS,
    PROMOTION_SCHEMA,
    SALES_PARTITIONS,
    STAGED_PARTITIONS,
    STAGED_SCHEMA,
    RunStamp,
    Warehouse,
    ledger_events,
    new_warehouse_path,
    refresh_promotions,
)


def _rebuild_days(warehouse: Warehouse, root: str, banner: str, days: list[dt.date], staged: DataFrame) -> None:
    """Replace the retailer's final rows of ``days`` by those of ``staged``, each day with its latest drop's promotions."""
    spark, scope = warehouse.spark, on_days({banner: days})
    rows = staged.where(scope)
    latest = [tuple(row) for row in rows.groupBy("day").agg(F.max("drop_day")).collect()]  # A row for each trade day.
    drops = sorted({drop for _, drop in latest})
    lines = decoded(spark, root, "promotions", banner, *(drops[i] for i in (0, -1) if drops)).where(on_days({banner: drops}, "drop_day"))
    paid = rows.where("is_useful = 1").drop("drop_day").join(spark.createDataFrame(latest, "day date, drop_day date"), "day")
    promotions = normalize_promotions(lines, False, warehouse.zone)
    final = build_final_rows(paid, *dimension_maps(spark, root, banner), promotions, DAILY_SCOPE)
    warehouse._overwrite_partitions("final", final, FINAL_SCHEMA, SALES_PARTITIONS, scope)


def load_history(warehouse: Warehouse, root: str, banner: str, start, end, stamp: RunStamp | None = None) -> list[dt.date]:
    """Load each of the retailer's drops in ``[start, end]`` as a load of its own, all in one pass.

    Drops without an item or payment file are left out. Meant for the first
    load of a retailer: all its rows are replaced. Returns the loaded drop days.
    """
    spark, start, end = warehouse.spark, as_date(start), as_date(end)
    missing = {day for days in missing_drop_days(spark, root, banner, start, end).values() for day in days}
    drops = [day for day in days_between(start, end) if day not in missing]
    if not drops:
        return []
    lines = lambda feed: decoded(spark, root, feed, banner, start, end).where(on_days({banner: drops}, "drop_day"))
    items, payments = clean_sale_items(lines("items"), warehouse.zone), clean_payments(lines("payments"))
    staged = build_staged_rows(items, payments, clean_products(lines("products")), DAILY_SCOPE, lineage=True)
    mine = F.col("banner") == banner
    warehouse._overwrite_partitions("staged", staged, STAGED_SCHEMA, STAGED_PARTITIONS, mine)
    refresh_promotions(warehouse, root, banner, drops[-1])
    held = {part for name in ("staged", "final") for part in _days(warehouse, name, mine)}
    _rebuild_days(warehouse, root, banner, sorted(held), warehouse.staged())
    done = [(banner, ymd(day), ledger_ops.SUCCESS, f"loaded {ymd(day)}", ymd(day)) for day in drops]
    warehouse.append_ledger(ledger_events(spark, done, stamp or RunStamp.local(), warehouse.zone))
    return drops


def _days(warehouse: Warehouse, name: str, scope) -> set[dt.date]:
    """Trade days with rows in ``scope`` of the staged or final table."""
    return {row["day"] for row in getattr(warehouse, name)().where(scope).select("day").distinct().collect()}


def withdraw_drops(warehouse: Warehouse, root: str, banner: str, start, end) -> DataFrame:
    """Take the retailer's drops in ``[start, end]`` out of all tables, as if they had never been loaded.

    Their trade days are rebuilt from the staged rows of other drops; a day
    without any disappears. The promotions table goes back to the latest drop
    that still has staged rows, or loses the retailer. Returns the final rows of
    the rebuilt days, none if nothing was withdrawn. The staged rows go last, so
    a run that stops before is made good by the next.
    """
    mine = F.col("banner") == banner
    in_range = F.col("drop_day").between(F.lit(as_date(start)), F.lit(as_date(end)))
    withdrawn = {part for part, _ in warehouse._partition_files("staged", STAGED_SCHEMA, STAGED_PARTITIONS, mine & in_range)}
    days = sorted({day for day, *_ in withdrawn})
    if withdrawn:
        left = warehouse.staged().where(mine & ~in_range)
        _rebuild_days(warehouse, root, banner, days, left)
        last = left.agg(F.max("drop_day")).first()[0]
        if last:
            refresh_promotions(warehouse, root, banner, last)
        else:
            warehouse._empty("promotions", PROMOTION_SCHEMA, PROMOTION_PARTITIONS, [(banner,)])
        warehouse._empty("staged", STAGED_SCHEMA, STAGED_PARTITIONS, withdrawn)
    return warehouse.final().where(on_days({banner: days}))


def withdraw_drops_job(
    spark: SparkSession, root: str, banner=None, start=None, end=None, warehouse: str | None = None
) -> DataFrame:
    """Withdraw a retailer's drops (default: the latest drop of the first retailer).

    A fresh warehouse gets the retailer's whole history first.
    """
    banner, first, last = default_scope(spark, root, banner, None, None)
    tables = Warehouse(spark, warehouse or new_warehouse_path(spark))
    if warehouse is None:
        load_history(tables, root, banner, first, last)
    return withdraw_drops(tables, root, banner, start or last, end or last)
