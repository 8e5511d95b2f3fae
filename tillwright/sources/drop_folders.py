"""Reading drop folders of raw text files into line tables.

Retailers' drops arrive as folders ``<root>/<banner>/<yyyyMMdd>/`` of text
files. :func:`read_drop_folder_lines` turns them into the line-table shape
every job reads (``banner, drop_day, file_name, line_no, line``):

* lines split on ``\\n`` only; a ``\\r`` before it stays in the line (the
  decoder removes one), and the bytes are kept exactly as written;
* ``file_name`` is the file's base name, with the URL escaping of the file
  source undone;
* ``line_no`` is the 1-based position of the line in its file. Large files
  are read in several splits, so positions are built without sorting a file
  in one task: each split's line count is aggregated (one row per split),
  running totals over a file's splits give each split's first line number,
  and a line adds its position inside its split. The few rows of splits go to
  the lines, which stay where they are read.

:func:`write_line_tables` stores the lines of every feed as the four line
tables, routing files by name like the loads do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.sources.line_tables import FEED_PREFIXES, FEED_TABLES, LINE_TABLE_SCHEMA, table_path

_FOLDER_PATTERN = r"/([^/]+)/([0-9]{8})/[^/]+$"


def drop_folder_paths(root: str, banners=None, days: list[dt.date] | None = None) -> list[str]:
    """Glob paths of the files of the given retailers and days (all when not given).

    Naming a day whose folder is missing makes the read fail before any data
    is produced.
    """
    root = root.rstrip("/")
    banner_parts = list(banners) if banners else ["*"]
    day_parts = [d.strftime("%Y%m%d") for d in days] if days is not None else ["[0-9]*"]
    return [f"{root}/{b}/{d}/*" for b in banner_parts for d in day_parts]


def read_drop_folder_lines(spark: SparkSession, root: str, banners=None, days: list[dt.date] | None = None) -> DataFrame:
    """Line rows of every file in the selected drop folders."""
    return _file_lines(spark.read.option("lineSep", "\n").text(drop_folder_paths(root, banners, days)))


def folder_source(spark: SparkSession, root: str, banner: str, days: list[dt.date]) -> Callable[[str], DataFrame]:
    """A function from a feed to its lines in one retailer's drop folders.

    Unlike in the line tables, a carriage return inside a line ends it. Days
    without a folder have no lines.
    """
    paths = f"{root.rstrip('/')}/{banner}/{{{','.join(d.strftime('%Y%m%d') for d in days)}}}/*"

    def lines(feed: str) -> DataFrame:
        # Files of other feeds are left out by name, before they are read.
        prefix = FEED_PREFIXES[feed]
        try:
            if prefix is not None:
                return _file_lines(spark.read.text(paths, pathGlobFilter=f"{prefix}*"))
            return _file_lines(spark.read.text(paths).where(feed_of_file(_unescaped("_metadata.file_name")) == feed))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], LINE_TABLE_SCHEMA)

    return lines


def _unescaped(name: str) -> F.Column:
    """A file name without the URL escaping of the file source."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def _file_lines(text: DataFrame) -> DataFrame:
    """Line-table rows of files read as text."""
    raw = (
        text
        .select(
            F.col("value").cast("binary").alias("line"),
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_name").alias("escaped_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    splits = raw.groupBy("file_path", "escaped_name", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path",
        "block_start",
        F.regexp_extract("file_path", _FOLDER_PATTERN, 1).alias("banner"),
        F.regexp_extract("file_path", _FOLDER_PATTERN, 2).alias("drop_day"),
        _unescaped("escaped_name").alias("file_name"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id") + 1).alias("shift"),
    )
    return raw.join(F.broadcast(offsets), ["file_path", "block_start"]).select(
        "banner", "drop_day", "file_name", (F.col("row_id") + F.col("shift")).alias("line_no"), "line"
    )


def feed_of_file(file_name) -> F.Column:
    """Feed a drop file belongs to: items, payments or products by name prefix, else promotions."""
    expr = None
    for feed, prefix in FEED_PREFIXES.items():
        if prefix is None:
            continue
        test = file_name.startswith(prefix)
        expr = F.when(test, F.lit(feed)) if expr is None else expr.when(test, F.lit(feed))
    return expr.otherwise(F.lit("promotions"))


def write_line_tables(lines: DataFrame, folder: str, mode: str = "overwrite") -> None:
    """Write drop lines as the four line tables under ``folder``."""
    tagged = lines.withColumn("_feed", feed_of_file(F.col("file_name")))
    for feed, table in FEED_TABLES.items():
        (
            tagged.where(F.col("_feed") == feed)
            .drop("_feed")
            .write.mode(mode)
            .parquet(table_path(folder, table))
        )
