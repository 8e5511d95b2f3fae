"""The warehouse as tables of the session's catalog.

The tables are declared, with all columns, before the first load, and loads
write into them. The catalog knows their partitions: a load lists the files of
those that it touches only, and its rows can be queried by name at once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import ledger as ledger_ops
from tillwright.plans.ledger_jobs import read_ledger
from tillwright.plans.scope import default_scope
from tillwright.plans.warehouse import (
    FINAL_SCHEMA,
    LEDGER_SCHEMA,
    PROMOTION_PARTITIONS,
    PROMOTION_SCHEMA,
    SALES_PARTITIONS,
    STAGED_PARTITIONS,
    STAGED_SCHEMA,
    Warehouse,
    load_date_range,
    new_warehouse_path,
)

# Columns and partitions of each table. Partition columns come last, as the catalog wants them.
TABLES = {
    "staged": (STAGED_SCHEMA, STAGED_PARTITIONS),
    "promotions": (PROMOTION_SCHEMA, PROMOTION_PARTITIONS),
    "final": (FINAL_SCHEMA, SALES_PARTITIONS),
    "ledger": (LEDGER_SCHEMA, ()),
}

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Let inserts replace only the partitions they have rows for; afterwards the session's own mode applies again."""
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


def _literal(value: object) -> str:
    """SQL text of a partition value."""
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


class CatalogWarehouse(Warehouse):
    """The warehouse tables in catalog database ``database``; all load jobs accept it as a :class:`Warehouse`.

    The database is made if needed, at ``path`` if that is given, else in the
    catalog's own folder.
    """

    def __init__(self, spark: SparkSession, database: str, path: str | None = None, zone: str = DEFAULT_ZONE):
        if not database.replace("_", "").isalnum():
            raise ValueError(f"unexpected database name {database!r}")
        location = f" LOCATION {_literal(path)}" if path else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location}")
        super().__init__(spark, spark.catalog.getDatabase(database).locationUri, zone)
        self.database = database
        self.declare()

    def declare(self) -> None:
        """Create the tables that don't exist yet; others keep their columns and rows."""
        for name, (schema, partitions) in TABLES.items():
            parted = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({schema}) USING parquet{parted}")

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def _written(self, table: DataFrame) -> bool:
        return True

    def _replace(self, name: str, rows: DataFrame, partitions: tuple[str, ...]) -> None:
        with _dynamic_overwrite(self.spark):
            rows.write.mode("overwrite").insertInto(f"{self.database}.{name}")

    def _empty(self, name: str, schema: str, partitions: tuple[str, ...], values: Iterable[tuple]) -> None:
        """Drop the given partitions, all in one statement."""
        specs = [", ".join(f"{p} = {_literal(v)}" for p, v in zip(partitions, part, strict=True)) for part in values]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.database}.{name} DROP IF EXISTS {', '.join(f'PARTITION ({s})' for s in specs)}")

    def append_ledger(self, events: DataFrame) -> None:
        events.select(*ledger_ops.LEDGER_COLUMNS).write.insertInto(f"{self.database}.ledger")

    def seed_ledger(self, ledger: DataFrame) -> None:
        ledger.select(*ledger_ops.LEDGER_COLUMNS).write.mode("overwrite").insertInto(f"{self.database}.ledger")


def table_rows_by_day(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each sales table, retailer and trade day (null for promotions), read by the tables' names."""
    columns = {"staged": ("banner", "day"), "promotions": ("promotion_banner", None), "final": ("banner", "day")}
    counts = [
        spark.table(f"{database}.{name}")
        .groupBy(F.col(banner).alias("banner"), (F.col(day) if day else F.lit(None).cast("date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "banner", "day", "rows")
        for name, (banner, day) in columns.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def create_sales_catalog(
    spark: SparkSession, root: str, banner: str | None = None, start=None, end=None, database: str | None = None
) -> DataFrame:
    """Declare the sales tables in the catalog, load a retailer's range into them and count their rows by day.

    Without parameters, loads the first retailer over its whole drop span, into
    a new database in the session's shared folder.
    """
    banner, start, end = default_scope(spark, root, banner, start, end)
    if database is None:
        tables = CatalogWarehouse(spark, f"sales_{uuid.uuid4().hex[:12]}", new_warehouse_path(spark))
        tables.seed_ledger(read_ledger(spark, root))
    else:
        tables = CatalogWarehouse(spark, database)
    load_date_range(tables, root, banner, start, end)
    return table_rows_by_day(spark, tables.database)
