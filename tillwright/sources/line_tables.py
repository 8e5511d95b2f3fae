"""Raw drop tables.

Each retailer sends one drop folder per day. Its files arrive here as line
tables with one row per physical line: ``banner``, ``drop_day`` (text
``yyyyMMdd``), ``file_name``, ``line_no`` and ``line`` (the raw GBK bytes).
Dimension tables (product map, shop map) and the run ledger sit beside them.

All readers take the folder as an argument; column pruning and filters on
``banner`` / ``drop_day`` reach the Parquet scan, so a retailer or day-range
load reads only what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

# Feed name -> line table.
FEED_TABLES = {
    "items": "pos_item_lines",
    "payments": "pos_pay_lines",
    "products": "product_master_lines",
    "promotions": "promo_lines",
}

# File-name prefixes that identify a feed's files in a drop (sale items,
# payments, product master). Promotion files are recognised by layout markers
# instead (see tillwright.operators.promotions).
FEED_PREFIXES = {
    "items": "实物流水",
    "payments": "金额流水",
    "products": "商品档案表",
    "promotions": None,
}

FEEDS = ("items", "payments", "products", "promotions")

# Columns of every line table.
LINE_TABLE_SCHEMA = StructType(
    [
        StructField("banner", StringType()),
        StructField("drop_day", StringType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", BinaryType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Raw line table of ``feed`` (items, payments, products or promotions)."""
    if feed not in FEED_TABLES:
        raise ValueError(f"unknown feed {feed!r}; expected one of {', '.join(FEEDS)}")
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(root, FEED_TABLES[feed]))
