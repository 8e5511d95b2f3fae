"""Decoding raw drop lines to text with their file lineage.

Drop files are GBK text. A line keeps everything but one trailing carriage
return; lines that are then empty are skipped. Bytes that are not valid GBK
become U+FFFD, as Java's decoder does when asked to substitute. Spark 4 only
accepts GBK in ``decode`` and substitutes bad bytes when the two legacy
charset settings are on, so :func:`enable_legacy_charsets` turns them on for
the session that owns the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.line_tables import FEED_PREFIXES, FEEDS, read_feed_lines

ENCODING = "GBK"

LINEAGE = ["banner", "drop_day", "file_name", "line_no"]

# Session setting: deal lines over so many tasks before they are decoded. Off
# unless set; it pays where a table is stored in fewer splits than there are cores.
DECODE_PARTITIONS = "spark.tillwright.decodePartitions"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow GBK in ``decode`` and substitute U+FFFD for undecodable bytes."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def strip_carriage_return(name: str) -> Column:
    """Remove one trailing ``\\r`` byte from binary column ``name``."""
    return F.expr(f"CASE WHEN substring({name}, -1, 1) = X'0D' THEN substring({name}, 1, length({name}) - 1) ELSE {name} END")


def drop_day_date(c: Column) -> Column:
    """Drop folder text ``yyyyMMdd`` as a date."""
    return F.to_date(c, "yyyyMMdd")


def feed_files(lines: DataFrame, feed: str) -> DataFrame:
    """Rows of the files that belong to ``feed`` (by file-name prefix)."""
    prefix = FEED_PREFIXES[feed]
    return lines if prefix is None else lines.where(F.col("file_name").startswith(prefix))


def decode_lines(lines: DataFrame, feed: str, encoding: str = ENCODING) -> DataFrame:
    """Decoded non-blank lines of one feed.

    Output: ``banner, drop_day date, file_name, line_no, text``. One row per
    input row whose line is not empty after removing a trailing ``\\r``;
    spaces, tabs, case and repeated lines are kept as they are.
    """
    enable_legacy_charsets(lines.sparkSession)
    if partitions := lines.sparkSession.conf.get(DECODE_PARTITIONS, None):
        lines = lines.repartition(int(partitions), "file_name", "line_no")
    body = strip_carriage_return("line")
    return (
        feed_files(lines, feed)
        .select(
            "banner",
            drop_day_date(F.col("drop_day")).alias("drop_day"),
            "file_name",
            "line_no",
            body.alias("body"),
        )
        .where(F.length("body") > 0)
        .select(*LINEAGE, F.decode("body", encoding).alias("text"))
    )


def scan_drop_lines(spark: SparkSession, root: str, feed: str = "items") -> DataFrame:
    """Every decoded line of ``feed`` across all retailers and drop days."""
    return decode_lines(read_feed_lines(spark, root, feed), feed)


def scan_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Decoded lines of all four feeds, tagged with a ``feed`` column."""
    parts = [scan_drop_lines(spark, root, feed).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS]
    return reduce(DataFrame.unionByName, parts)
