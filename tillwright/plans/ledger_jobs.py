"""Run-ledger jobs over the ``run_ledger`` table of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import ledger as ledger_ops
from tillwright.plans.scope import as_date
from tillwright.sources.line_tables import read_table

LEDGER_TABLE = "run_ledger"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The run ledger of folder ``root``."""
    return read_table(spark, root, LEDGER_TABLE)


def ledger_resolve_errors(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with errors covered by a later success relabelled."""
    return ledger_ops.ledger_resolve_errors(read_ledger(spark, root))


def ledger_latest_days(spark: SparkSession, root: str) -> DataFrame:
    """Latest success and latest / earliest open error day per retailer."""
    return ledger_ops.ledger_latest_days(ledger_resolve_errors(spark, root))


def ledger_pending_range(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Range of drop days the next catch-up must load, per retailer (``as_of`` default today)."""
    day = as_date(as_of) or dt.date.today()
    return ledger_ops.ledger_pending_range(ledger_latest_days(spark, root), F.lit(day).cast("date"))


def ledger_covered_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day each successful run loaded."""
    return ledger_ops.ledger_covered_days(read_ledger(spark, root)).select("banner", "data_day", "range_start", "day")


def ledger_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Per-day load status of every retailer over the ledger's history."""
    ledger = read_ledger(spark, root)
    return ledger_ops.ledger_run_history(
        ledger_ops.ledger_resolve_errors(ledger), ledger_ops.ledger_covered_days(ledger)
    )


# DuckDB SQL over the same ledger table (view ``run_ledger``), stating what the
# ledger jobs return; tests compare the Spark jobs with it.

RESOLVED_LEDGER_SQL = """
SELECT l.data_day, l.banner, l.msg,
       CASE WHEN l.log_level = 'error' AND EXISTS (
                SELECT 1 FROM run_ledger s
                WHERE s.banner = l.banner AND s.log_level = 'success'
                  AND try_strptime(s.data_day, '%Y%m%d') >= try_strptime(l.data_day, '%Y%m%d')
                  AND (s.range_start IS NULL
                       OR try_strptime(s.range_start, '%Y%m%d') <= try_strptime(l.data_day, '%Y%m%d')))
            THEN 'success_from_error' ELSE l.log_level END AS log_level,
       l.timestamp, l.host_address, l.hostname, l.log_type, l.worker, l.range_start
FROM run_ledger l
"""

LATEST_LEDGER_DAYS_SQL = f"""
WITH r AS ({RESOLVED_LEDGER_SQL})
SELECT banner,
       max(CASE WHEN log_level = 'success' THEN CAST(try_strptime(data_day, '%Y%m%d') AS DATE) END) AS success_day,
       max(CASE WHEN log_level = 'error' THEN CAST(try_strptime(data_day, '%Y%m%d') AS DATE) END) AS error_day,
       min(CASE WHEN log_level = 'error' THEN CAST(try_strptime(data_day, '%Y%m%d') AS DATE) END) AS open_error_day
FROM r GROUP BY banner
"""

_COVERED_WITH_TIME_SQL = """
WITH s AS (
    SELECT banner, timestamp,
           CAST(try_strptime(data_day, '%Y%m%d') AS DATE) AS e,
           CAST(try_strptime(range_start, '%Y%m%d') AS DATE) AS rs,
           range_start IS NULL AS rs_null
    FROM run_ledger WHERE log_level = 'success'
), b AS (SELECT *, CASE WHEN rs_null THEN e ELSE rs END AS st FROM s)
SELECT banner, e AS data_day, rs AS range_start, CAST(d AS DATE) AS day, timestamp
FROM b, unnest(CASE WHEN st IS NULL OR e IS NULL THEN [NULL::DATE]
                    WHEN st <= e THEN CAST(generate_series(st, e, INTERVAL 1 DAY) AS DATE[])
                    ELSE CAST([] AS DATE[]) END) AS t(d)
"""

COVERED_LEDGER_DAYS_SQL = f"SELECT banner, data_day, range_start, day FROM ({_COVERED_WITH_TIME_SQL})"

LEDGER_RUN_HISTORY_SQL = f"""
WITH r AS ({RESOLVED_LEDGER_SQL}),
c AS ({_COVERED_WITH_TIME_SQL}),
ev AS (
    SELECT banner, CAST(try_strptime(data_day, '%Y%m%d') AS DATE) AS day, log_level AS kind, timestamp FROM r
    UNION ALL
    SELECT banner, day, 'cover' AS kind, timestamp FROM c
)
SELECT banner, day,
       CASE WHEN count(*) FILTER (WHERE kind = 'cover') > 0 THEN 'loaded'
            WHEN bool_or(kind = 'error') THEN 'failed' ELSE 'warned' END AS status,
       count(*) FILTER (WHERE kind = 'cover') AS runs,
       max(timestamp) AS last_event
FROM ev WHERE day IS NOT NULL
GROUP BY banner, day
HAVING bool_or(kind IN ('cover', 'error', 'success_from_error', 'warn'))
"""
