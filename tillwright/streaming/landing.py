"""Streaming ingestion of drop lines.

Drop lines arrive as Parquet files of line rows (``banner, drop_day,
file_name, line_no, line``) in one folder per feed. The jobs here keep
derived tables current as files land, and survive stops and restarts:

* Each stream's progress (which files belong to which micro-batch) is kept
  in its checkpoint folder, so a restart neither skips nor re-reads files.
* Stateless cleaning writes through Spark's file sink, which commits each
  batch exactly once.
* Jobs whose result depends on several feeds (a drop's items, payments and
  product master may land in different batches) use ``foreachBatch``: the
  batch's rows are first *landed* under ``batch_id=N`` with overwrite, so a
  replayed batch rewrites the same files instead of adding copies; then only
  the drops or trade days the batch touched are recomputed from everything
  landed so far and replace their partitions of the output (dynamic
  partition overwrite). Results therefore converge to the batch answer
  whatever the batch split.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillwright.plans.scope import as_date, on_days
from tillwright.sources.line_tables import FEED_PREFIXES, FEED_TABLES
from tillwright.sources.line_tables import LINE_TABLE_SCHEMA as LINE_SCHEMA

LANDING_PARTITIONS = ("feed", "banner", "drop_day", "batch_id")
DROPS_SCHEMA = "feed string, banner string, drop_day string, named boolean, batch_id long"


def feed_source(root: str, feed: str) -> str:
    """Path pattern matching a feed's line files under ``root``."""
    return f"{root.rstrip('/')}/{FEED_TABLES[feed]}*.parquet"


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of line rows from files matching ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def feeds_stream(
    spark: SparkSession, sources: dict[str, str], files_per_trigger: int | None = None
) -> DataFrame:
    """One stream of line rows from several feeds, tagged with ``feed``."""
    parts = [
        line_stream(spark, path, files_per_trigger).withColumn("feed", F.lit(feed)) for feed, path in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class Landing:
    """Landed line rows of a stream, partitioned by feed, retailer, drop and batch.

    A small table beside them lists the drops of each batch, so asking what has
    landed opens no line file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows; replaying the batch overwrites the same partitions."""
        named = reduce(
            lambda test, feed: test | ((F.col("feed") == feed) & F.col("file_name").startswith(FEED_PREFIXES[feed])),
            [feed for feed, prefix in FEED_PREFIXES.items() if prefix], F.lit(False),
        )
        drops = batch.groupBy("feed", "banner", "drop_day").agg(F.max(named).alias("named"))
        for rows, path, partitions in (
            (batch, self.path, LANDING_PARTITIONS), (drops.coalesce(1), f"{self.path}_drops", ("batch_id",))
        ):
            (
                rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partitions)
                .parquet(path)
            )

    def drops(self) -> DataFrame:
        """Drops of each batch: ``feed, banner, drop_day, named, batch_id``.

        ``named`` says whether the batch had a file of the drop whose name is that of its feed.
        """
        return self._read(f"{self.path}_drops", StructType.fromDDL(DROPS_SCHEMA))

    def drop_days(self) -> DataFrame:
        """Every landed ``(banner, drop_day)``."""
        return self.drops().select("banner", "drop_day").distinct()

    def watermarks(self, batch_id: int | None) -> DataFrame:
        """Per retailer: latest landed drop day, and the latest before batch ``batch_id``.

        Columns ``banner, watermark, previous``; ``previous`` is null for a
        retailer first seen in that batch (or when ``batch_id`` is None).
        """
        landed = self.drops()
        before = F.col("batch_id") < F.lit(batch_id) if batch_id is not None else F.lit(False)
        return landed.groupBy("banner").agg(
            F.max("drop_day").alias("watermark"),
            F.max(F.when(before, F.col("drop_day"))).alias("previous"),
        )

    def _landed(self) -> DataFrame:
        schema = StructType(
            [f for f in LINE_SCHEMA.fields if f.name not in ("banner", "drop_day")]
            + [
                StructField("feed", StringType()),
                StructField("banner", StringType()),
                StructField("drop_day", StringType()),
                StructField("batch_id", LongType()),
            ]
        )
        return self._read(self.path, schema)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], schema)

    def lines(self, feed: str, drops: DataFrame | None = None) -> DataFrame:
        """Landed rows of ``feed`` in line-table shape, optionally only for ``drops``.

        ``drops`` holds ``(banner, drop_day)`` text keys, few enough to collect (the
        drops one batch touched); only their files are read.
        """
        rows = self._landed().where(F.col("feed") == feed)
        if drops is not None:
            days: dict[str, set] = {}
            for banner, day in drops.distinct().collect():
                days.setdefault(banner, set()).add(as_date(day))
            rows = rows.where(on_days(days, "drop_day", text=True))
        return rows.select(*[f.name for f in LINE_SCHEMA.fields])


def overwrite_partitions(df: DataFrame, path: str, partitions: tuple[str, ...]) -> None:
    """Replace the partitions present in ``df`` at ``path``."""
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def run_landing_stream(
    spark: SparkSession,
    sources: dict[str, str],
    landing: Landing,
    checkpoint: str,
    recompute: Callable[[DataFrame, int], None],
    available_now: bool = True,
    files_per_trigger: int | None = None,
    processing_time: str = "1 minute",
):
    """Start a stream that lands each batch, then calls ``recompute(touched_drops, batch_id)``.

    ``touched_drops`` lists the ``(banner, drop_day)`` keys of the batch, with
    the feeds seen for each. With ``available_now`` the stream processes what
    has landed and stops; otherwise it polls every ``processing_time``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (landed, then its keys), so keep it once;
        # lost blocks are recomputed from the batch's own files.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            landing.land(batch, batch_id)
            keys = batch.select("feed", "banner", "drop_day").distinct().collect()
        finally:
            batch.unpersist()
        schema = StructType([StructField(c, StringType()) for c in ("feed", "banner", "drop_day")])
        recompute(spark.createDataFrame([tuple(k) for k in keys], schema), batch_id)

    writer = (
        feeds_stream(spark, sources, files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
