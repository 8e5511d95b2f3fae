"""Run-ledger queries: which days are loaded, failed or still pending.

The ledger is an append-only table of run events (all text columns).
Successes are logged under the last day of a run's range, errors under its
first; ``range_start`` records the first day of the range (null on old rows).
These queries serve every retailer at once and never move ledger rows to the
driver; only the final pending ranges, one row per retailer, are collected by
the catch-up jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEDGER_COLUMNS = [
    "data_day",
    "banner",
    "msg",
    "log_level",
    "timestamp",
    "host_address",
    "hostname",
    "log_type",
    "worker",
    "range_start",
]

INFO, SUCCESS, WARN, ERROR = "info", "success", "warn", "error"
RESOLVED_ERROR = "success_from_error"
# log_type of ETL events, the only type this job writes.
ETL_LOG_TYPE = "1"


def ledger_date(c: Column) -> Column:
    """A ledger day (``yyyyMMdd`` text) as a date; null when unreadable."""
    return F.try_to_date(c, "yyyyMMdd")


def ledger_resolve_errors(ledger: DataFrame) -> DataFrame:
    """Relabel errors covered by a later success of the same retailer.

    A success covers the days from its ``range_start`` (all earlier days when
    null) through its ``data_day``. Instead of pairing every error with every
    success, events are sorted per retailer by the first day they speak for
    (successes by range start, placed before errors on the same day); an error
    is covered when the largest success end seen so far reaches its day. One
    sort per retailer, whose ledger grows by a few rows a day.
    """
    day = ledger_date(F.col("data_day"))
    start = ledger_date(F.col("range_start"))
    is_success = F.col("log_level") == SUCCESS
    is_error = F.col("log_level") == ERROR
    marked = ledger.select(
        "*",
        F.when(is_success, F.coalesce(start, F.lit("0001-01-01").cast("date")))
        .otherwise(day)
        .alias("_sort_day"),
        F.when(is_success, F.lit(0)).otherwise(F.lit(1)).alias("_kind"),
        F.when(is_success & (F.col("range_start").isNull() | start.isNotNull()), day).alias("_covers_to"),
    )
    order = (
        Window.partitionBy("banner")
        .orderBy(F.col("_sort_day").asc_nulls_last(), "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reach = F.max("_covers_to").over(order)
    covered = is_error & day.isNotNull() & F.col("_sort_day").isNotNull() & (reach >= day)
    level = F.when(covered, F.lit(RESOLVED_ERROR)).otherwise(F.col("log_level"))
    return marked.select(*[level.alias(c) if c == "log_level" else F.col(c) for c in LEDGER_COLUMNS])


def ledger_latest_days(resolved: DataFrame) -> DataFrame:
    """Latest success day and latest / earliest still-open error day per retailer."""
    day = ledger_date(F.col("data_day"))
    return resolved.groupBy("banner").agg(
        F.max(F.when(F.col("log_level") == SUCCESS, day)).alias("success_day"),
        F.max(F.when(F.col("log_level") == ERROR, day)).alias("error_day"),
        F.min(F.when(F.col("log_level") == ERROR, day)).alias("open_error_day"),
    )


def ledger_pending_range(latest: DataFrame, as_of: Column) -> DataFrame:
    """Inclusive drop-day range the next catch-up must load, per retailer.

    Resume from the earliest open error so no failed day is skipped, else the
    day after the latest success; end the day before ``as_of``.
    """
    start = F.coalesce(F.col("open_error_day"), F.date_add(F.col("success_day"), 1))
    end = F.date_sub(as_of, 1)
    return (
        latest.select("banner", start.alias("range_start"), end.alias("range_end"))
        .where(F.col("range_start").isNotNull() & (F.col("range_start") <= F.col("range_end")))
    )


def ledger_covered_days(ledger: DataFrame) -> DataFrame:
    """One row per success row and day it loaded, from range start through data day."""
    end = ledger_date(F.col("data_day"))
    start_raw = ledger_date(F.col("range_start"))
    start = F.when(F.col("range_start").isNull(), end).otherwise(start_raw)
    unreadable = end.isNull() | start.isNull()
    days = (
        F.when(unreadable, F.array(F.lit(None).cast("date")))
        .when(start <= end, F.sequence(start, end))
        .otherwise(F.array().cast("array<date>"))
    )
    return ledger.where(F.col("log_level") == SUCCESS).select(
        "banner",
        end.alias("data_day"),
        start_raw.alias("range_start"),
        F.explode(days).alias("day"),
        "timestamp",
    )


def ledger_run_history(resolved: DataFrame, covered: DataFrame) -> DataFrame:
    """Per retailer and day: loaded, failed or only warned, with run counts.

    Both inputs are tagged and unioned, then aggregated once per
    ``(banner, day)``: no join between the ledger and its expansion.
    """
    named = resolved.select(
        "banner",
        ledger_date(F.col("data_day")).alias("day"),
        F.col("log_level").alias("kind"),
        "timestamp",
    )
    covers = covered.select("banner", "day", F.lit("cover").alias("kind"), "timestamp")
    events = named.unionByName(covers).where(F.col("day").isNotNull())
    qualifies = F.col("kind").isin("cover", ERROR, RESOLVED_ERROR, WARN)
    agg = events.groupBy("banner", "day").agg(
        F.max(qualifies.cast("int")).alias("_keep"),
        F.count(F.when(F.col("kind") == "cover", 1)).alias("runs"),
        F.max((F.col("kind") == ERROR).cast("int")).alias("_failed"),
        F.max("timestamp").alias("last_event"),
    )
    status = (
        F.when(F.col("runs") > 0, F.lit("loaded"))
        .when(F.col("_failed") == 1, F.lit("failed"))
        .otherwise(F.lit("warned"))
    )
    return agg.where(F.col("_keep") == 1).select("banner", "day", status.alias("status"), "runs", "last_event")
