"""Catalog tables: declared before any load, filled by loads, readable by name."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwright.plans import catalog, sales
from tillwright.plans import warehouse as W

BANNER = "BN11"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    return catalog.CatalogWarehouse(spark, "sales_test", tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))


def test_declared_loaded_and_emptied_tables(spark, small_root, tables):
    wanted = {
        "staged": sales.build_staged_sales(spark, small_root, BANNER, "20240603", "20240604"),
        "final": sales.build_final_sales(spark, small_root, BANNER, "20240603", "20240604"),
    }
    for name, frame in wanted.items():
        declared = spark.table(f"sales_test.{name}")
        assert declared.isEmpty()
        types = dict(frame.dtypes)
        assert [c for c in declared.dtypes if c[0] in types] == frame.dtypes
    assert spark.table("sales_test.promotions").isEmpty()

    mode = spark.conf.get(catalog.OVERWRITE_MODE)
    W.load_date_range(tables, small_root, BANNER, "20240603", "20240604")
    assert spark.conf.get(catalog.OVERWRITE_MODE) == mode
    for name, frame in wanted.items():
        assert rows(spark.table(f"sales_test.{name}").select(frame.columns)) == rows(frame)
    before = {name: rows(spark.table(f"sales_test.{name}")) for name in catalog.TABLES}
    catalog.CatalogWarehouse(spark, "sales_test")
    assert {name: rows(spark.table(f"sales_test.{name}")) for name in catalog.TABLES} == before

    # A later load of another retailer leaves these rows alone and shows at once, by name.
    W.load_date_range(tables, small_root, "BN27", "20240605", "20240605")
    assert rows(spark.table("sales_test.final").where(F.col("banner") == BANNER)) == before["final"]
    counted = {(r["table_name"], r["banner"]): 0 for r in catalog.table_rows_by_day(spark, "sales_test").collect()}
    assert {("staged", "BN27"), ("final", "BN27"), ("promotions", "BN27")} <= set(counted)

    days = [r["day"] for r in tables.final().where(F.col("banner") == "BN27").select("day").distinct().collect()]
    tables.drop_partitions("final", "BN27", days)
    assert rows(tables.final()) == before["final"]


@pytest.mark.parametrize("kind", ["catalog", "folder"])
def test_partition_values_with_special_characters(spark, tables, kind):
    if kind == "folder":
        tables = W.Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=W.shared_folder(spark)))
    odd = "a'b:/\\=%{}[]"
    values = {f.name: None for f in tables.final().schema.fields} | {"flow_no": "1", "banner": odd}
    line = spark.createDataFrame([tuple(values.values())], tables.final().schema).withColumn("day", F.to_date(F.lit("2020-01-01")))
    scope = F.col("banner") == odd
    tables._overwrite_partitions("final", line, W.FINAL_SCHEMA, W.SALES_PARTITIONS, scope)
    assert tables.final().where(scope).count() == 1
    tables._overwrite_partitions("final", line.limit(0), W.FINAL_SCHEMA, W.SALES_PARTITIONS, scope)
    assert tables.final().where(scope).count() == 0
