"""Load parameters: retailers, drop-day ranges and drop completeness.

Dates are accepted as ``datetime.date``, ``yyyyMMdd`` or ``yyyy-MM-dd``
text. When a job is called without a retailer or range, the defaults are read
from the drop tables with one small aggregate (a row per retailer), so a job
always covers the whole span of data it is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.line_tables import FEED_PREFIXES, read_feed_lines


class MissingDropError(RuntimeError):
    """A day in a load range has no file of a required feed for the retailer."""

    def __init__(self, banner: str, missing: dict[str, list[dt.date]]):
        self.banner = banner
        self.missing = missing
        detail = "; ".join(f"{feed}: {', '.join(d.strftime('%Y%m%d') for d in days)}" for feed, days in missing.items())
        super().__init__(f"drop incomplete for {banner}: {detail}")


def as_date(value) -> dt.date | None:
    """Parse a date parameter."""
    if value is None or isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y-%m-%d" if "-" in text else "%Y%m%d"
    return dt.datetime.strptime(text, fmt).date()


def ymd(day: dt.date) -> str:
    """Drop-folder text of a date."""
    return day.strftime("%Y%m%d")


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of days; empty when ``start`` is after ``end``."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def feed_lines(
    spark: SparkSession,
    root: str,
    feed: str,
    banner: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Raw lines of one feed, restricted to a retailer and drop-day range.

    The restrictions are plain comparisons on the scan's columns, so they
    are pushed into the Parquet reader (and prune partitions when the line
    tables are partitioned by retailer and day).
    """
    df = read_feed_lines(spark, root, feed)
    if banner is not None:
        df = df.where(F.col("banner") == banner)
    if start is not None:
        df = df.where(F.col("drop_day") >= ymd(start))
    if end is not None:
        df = df.where(F.col("drop_day") <= ymd(end))
    return df


def default_scope(spark: SparkSession, root: str, banner=None, start=None, end=None) -> tuple[str, dt.date, dt.date]:
    """Fill in a missing retailer (first by name) and range (its whole drop span)."""
    start, end = as_date(start), as_date(end)
    if banner is not None and start is not None and end is not None:
        return banner, start, end
    items = read_feed_lines(spark, root, "items")
    if banner is not None:
        items = items.where(F.col("banner") == banner)
    row = (
        items.groupBy("banner")
        .agg(F.min("drop_day").alias("first"), F.max("drop_day").alias("last"))
        .orderBy("banner")
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError("no sale-item drops to choose a default load from")
    banner = row[0]["banner"]
    return banner, start or as_date(row[0]["first"]), end or as_date(row[0]["last"])


def latest_drop_day(spark: SparkSession, root: str) -> dt.date:
    """Latest drop day in the sale-item table."""
    value = read_feed_lines(spark, root, "items").agg(F.max("drop_day")).collect()[0][0]
    return as_date(value)


def missing_drop_days(
    spark: SparkSession, root: str, banner: str, start: dt.date, end: dt.date, feeds=("items", "payments")
) -> dict[str, list[dt.date]]:
    """Days of ``[start, end]`` on which the retailer's drop lacks a feed's files.

    One query over the feeds' file lists; collects at most one row per feed
    and day of the range.
    """
    wanted = days_between(start, end)
    if not wanted:
        return {}
    parts = []
    for feed in feeds:
        lines = feed_lines(spark, root, feed, banner, start, end)
        prefix = FEED_PREFIXES[feed]
        if prefix is not None:
            lines = lines.where(F.col("file_name").startswith(prefix))
        parts.append(lines.select(F.lit(feed).alias("feed"), "drop_day"))
    present: dict[str, set[dt.date]] = {feed: set() for feed in feeds}
    for row in reduce(DataFrame.unionByName, parts).distinct().collect():
        present[row["feed"]].add(as_date(row["drop_day"]))
    missing = {feed: [d for d in wanted if d not in present[feed]] for feed in feeds}
    return {feed: days for feed, days in missing.items() if days}


def require_drops(spark: SparkSession, root: str, banner: str, start: dt.date, end: dt.date) -> None:
    """Fail before any output when a day lacks the retailer's item or payment file."""
    missing = missing_drop_days(spark, root, banner, start, end)
    if missing:
        raise MissingDropError(banner, missing)


def on_days(days: dict[str, Iterable[dt.date]], day_column: str = "day", text: bool = False) -> Column:
    """Rows of the given days of each retailer.

    ``text`` says that the day column holds ``yyyyMMdd`` text. The plan is as
    large for many retailers as for one: their bounds reach the scan, and one
    set of keys settles the rest (or picks partitions, if both columns are such).
    """
    write = ymd if text else dt.date.isoformat
    wanted = [(banner, day) for banner, own in days.items() for day in own]
    if not wanted:
        return F.lit(False)
    first, last = (pick(day for _, day in wanted) for pick in (min, max))
    banner, day = F.col("banner"), F.col(day_column)
    bounds = day.between(*(F.lit(ymd(d) if text else d) for d in (first, last))) & banner.isin(sorted(days))
    return bounds & F.concat_ws("/", day.cast("string"), banner).isin([f"{write(day)}/{banner}" for banner, day in wanted])


def in_spans(spans: list[tuple[str, dt.date, dt.date]], day_column: str = "drop_day", text: bool = True) -> Column:
    """Rows of any ``(banner, first, last)`` span, one for each retailer."""
    return on_days({banner: days_between(first, last) for banner, first, last in spans}, day_column, text)


def missing_drops_by_retailer(
    source: Callable[[str], DataFrame], spans: list[tuple[str, dt.date, dt.date]], feeds=("items", "payments")
) -> dict[str, dict[str, list[dt.date]]]:
    """Per retailer, the days of its span lacking a feed's files; one query for all retailers.

    ``source`` gives the raw lines of a feed.
    """
    parts = []
    for feed in feeds:
        lines = source(feed).where(in_spans(spans))
        prefix = FEED_PREFIXES[feed]
        if prefix is not None:
            lines = lines.where(F.col("file_name").startswith(prefix))
        parts.append(lines.select(F.lit(feed).alias("feed"), "banner", "drop_day"))
    present: set[tuple[str, str, dt.date]] = set()
    if spans:
        for row in reduce(DataFrame.unionByName, parts).distinct().collect():
            present.add((row["feed"], row["banner"], as_date(row["drop_day"])))
    result = {}
    for banner, first, last in spans:
        missing = {
            feed: [d for d in days_between(first, last) if (feed, banner, d) not in present] for feed in feeds
        }
        missing = {feed: days for feed, days in missing.items() if days}
        if missing:
            result[banner] = missing
    return result
