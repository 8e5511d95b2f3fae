"""Continuous jobs over landing drop lines.

Each ``start_*`` function starts a streaming query (or two) and returns it;
each ``*_job`` function runs one over a folder of line tables with the
``availableNow`` trigger, waits for it, and returns the output table, which
is what a scheduled run of the stream leaves behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.money import SUM_MONEY_TYPE, SUM_QUANTITY_TYPE
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.operators import items as item_ops
from tillwright.operators import payments as payment_ops
from tillwright.operators import products as product_ops
from tillwright.operators.enrich import STAGED_COLUMNS, build_staged_rows
from tillwright.plans.scope import on_days
from tillwright.plans.warehouse import shared_folder
from tillwright.sources.decode import decode_lines
from tillwright.streaming.landing import (
    Landing,
    feed_source,
    line_stream,
    overwrite_partitions,
    run_landing_stream,
)

SALE_ITEM_COLUMNS = item_ops.SALE_ITEM_COLUMNS


def _drops_of(keys: DataFrame, feeds: tuple[str, ...]) -> DataFrame:
    return keys.where(F.col("feed").isin(*feeds)).select("banner", "drop_day").distinct()


# -- cleaning: stateless, file sinks --------------------------------------


def start_clean_sale_items(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
):
    """Clean item lines as they land: accepted lines to ``output/accepted``, rejected to ``output/quarantine``.

    Lines are judged alone, so no state is kept; each sink commits a batch
    exactly once through its own checkpoint.
    """
    decoded = decode_lines(line_stream(spark, source, files_per_trigger), "items")
    outputs = {
        "accepted": item_ops.clean_sale_items(decoded, zone),
        "quarantine": item_ops.quarantine_sale_items(decoded, zone),
    }
    queries = []
    for name, frame in outputs.items():
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{output}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


# -- staged sales of every drop, revised as its feeds fill in ---------------


def start_ingest_drops(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
):
    """Keep ``output`` equal to the daily staged sales of every drop landed so far.

    A batch touching any feed of a drop recomputes that drop's staged rows
    from all its landed items, payments and products, and replaces the
    drop's partition ``(banner, drop_day)``.
    """
    land = Landing(spark, landing)

    def recompute(keys: DataFrame, batch_id: int) -> None:
        drops = _drops_of(keys, ("items", "payments", "products"))
        items = item_ops.clean_sale_items(decode_lines(land.lines("items", drops), "items"), zone)
        payments = payment_ops.clean_payments(decode_lines(land.lines("payments", drops), "payments"))
        products = product_ops.clean_products(decode_lines(land.lines("products", drops), "products"))
        staged = build_staged_rows(items, payments, products, ("banner", "drop_day"), lineage=True)
        overwrite_partitions(staged, output, ("banner", "drop_day"))

    return run_landing_stream(spark, sources, land, checkpoint, recompute, available_now, files_per_trigger)


# -- tenders of the same or the next drop ------------------------------------


def start_payment_matching(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
):
    """Match each sale line to tenders of its drop or the next day's drop.

    Each tender is joined under the two drop days it can pay (its own and
    the day before), so the match is an equi-join on ``(banner, drop_day,
    receipt)``. A retailer's *watermark* is its latest landed drop day. A
    line without a tender yet is held back until the watermark has passed
    its drop day (the following day has arrived, or will not); lines with
    tenders are written at once and revised when next-day tenders land.

    A batch recomputes the lines of the drops whose items it brought, of the
    drops its payments can pay (``p`` and ``p - 1``) and of the drops the
    advancing watermark released; each replaces its ``(banner, drop_day)``
    partition of ``output``.
    """
    land = Landing(spark, landing)

    def recompute(keys: DataFrame, batch_id: int) -> None:
        item_drops = _drops_of(keys, ("items",))
        pay_drops = _drops_of(keys, ("payments",))
        earlier = pay_drops.select("banner", _shift_day("drop_day", -1).alias("drop_day"))
        marks = land.watermarks(batch_id)
        released = _released_drops(land, marks)
        lines_of = item_drops.unionByName(pay_drops).unionByName(earlier).unionByName(released).distinct()
        write_matches(land, lines_of, marks.select("banner", "watermark"), output, zone)

    return run_landing_stream(spark, sources, land, checkpoint, recompute, available_now, files_per_trigger)


def _shift_day(column: str, days: int):
    return F.date_format(F.date_add(F.to_date(column, "yyyyMMdd"), days), "yyyyMMdd")


def _released_drops(land: Landing, marks: DataFrame) -> DataFrame:
    """Drops of each retailer between its previous and current watermark."""
    drops = land.drop_days().join(marks, "banner")
    opened = F.col("previous").isNull() | (F.col("drop_day") >= F.col("previous"))
    return drops.where(opened & (F.col("drop_day") < F.col("watermark"))).select("banner", "drop_day")


def write_matches(land: Landing, lines_of: DataFrame, marks: DataFrame | None, output: str, zone: str) -> None:
    """Recompute and write the tender matches of the lines of ``lines_of`` drops.

    With ``marks`` (``banner, watermark``), unmatched lines of drops not yet
    passed by their retailer's watermark are held back; without, all are written.
    """
    pay_of = lines_of.unionByName(lines_of.select("banner", _shift_day("drop_day", 1).alias("drop_day"))).distinct()
    lines = item_ops.clean_sale_items(decode_lines(land.lines("items", lines_of), "items"), zone)
    tenders = payment_ops.clean_payments(decode_lines(land.lines("payments", pay_of), "payments"))
    matched = match_tenders(lines, tenders)
    if marks is not None:
        passed = F.date_format("drop_day", "yyyyMMdd") < F.col("watermark")
        matched = (
            matched.join(F.broadcast(marks), "banner", "left")
            .where((F.col("tenders") > 0) | F.coalesce(passed, F.lit(False)))
            .drop("watermark")
        )
    overwrite_partitions(matched, output, ("banner", "drop_day"))


def match_tenders(lines: DataFrame, tenders: DataFrame) -> DataFrame:
    """Per sale line: tenders of its drop or the next, late tenders, and the first tender's pay type."""
    targets = tenders.select(
        "banner",
        F.explode(F.array(F.col("drop_day"), F.date_sub("drop_day", 1))).alias("line_drop"),
        F.col("drop_day").alias("p_drop"),
        F.col("file_name").alias("p_file"),
        F.col("line_no").alias("p_line"),
        F.col("flow_no_m").alias("flow_no"),
        "pay_type",
    )
    joined = lines.select("banner", "drop_day", "file_name", "line_no", "flow_no").join(
        targets.withColumnRenamed("line_drop", "drop_day"), ["banner", "drop_day", "flow_no"], "left"
    )
    return joined.groupBy("banner", "drop_day", "file_name", "line_no").agg(
        F.count("p_drop").alias("tenders"),
        F.count(F.when(F.col("p_drop") > F.col("drop_day"), 1)).alias("late_tenders"),
        F.min_by("pay_type", F.struct("p_drop", "p_file", "p_line")).alias("first_pay_type"),
    )


# -- per-shop daily totals, revised by late lines ----------------------------


def start_daily_shop_totals(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    zone: str = DEFAULT_ZONE,
):
    """Keep per-shop daily paid totals current, revising earlier days when late lines land.

    Work per batch follows the drops it touched, not the history:

    1. the touched drops' paid lines are reduced to one row per receipt,
       shop and trade day, replacing those drops' partitions of a receipt
       table partitioned by ``(banner, day, drop_day)`` (next to ``output``);
    2. the trade days those receipts fall on are re-totalled from the receipt
       table, reading only their ``(banner, day)`` partitions, and replace
       the same partitions of ``output``.
    """
    land = Landing(spark, landing)
    receipts_path = output.rstrip("/") + "_receipts"

    def recompute(keys: DataFrame, batch_id: int) -> None:
        drops = _drops_of(keys, ("items", "payments"))
        lines = item_ops.clean_sale_items(decode_lines(land.lines("items", drops), "items"), zone)
        payments = payment_ops.clean_payments(decode_lines(land.lines("payments", drops), "payments"))
        receipts = paid_receipts(lines, payments)
        overwrite_partitions(receipts, receipts_path, RECEIPT_PARTITIONS)
        days_of: dict[str, list] = {}
        for row in receipts.select("banner", "day").distinct().collect():
            days_of.setdefault(row["banner"], []).append(row["day"])
        if not days_of:
            return
        stored = spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path).where(on_days(days_of))
        overwrite_partitions(totals_from_receipts(stored), output, ("banner", "day"))

    return run_landing_stream(spark, sources, land, checkpoint, recompute, available_now, files_per_trigger)


RECEIPT_PARTITIONS = ("banner", "day", "drop_day")
RECEIPT_SCHEMA = (
    "retailer_shop_code string, flow_no string, lines bigint, quantity decimal(28,3), amount decimal(28,2), "
    "banner string, day date, drop_day date"
)


def paid_receipts(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid lines (a tender in their own drop) reduced to one row per receipt, shop, trade day and drop."""
    paid = payments.select("banner", "drop_day", F.col("flow_no_m").alias("flow_no")).distinct()
    return (
        lines.join(paid, ["banner", "drop_day", "flow_no"], "left_semi")
        .groupBy("banner", "day", "drop_day", "retailer_shop_code", "flow_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast(SUM_QUANTITY_TYPE).alias("quantity"),
            F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount"),
        )
    )


def totals_from_receipts(receipts: DataFrame) -> DataFrame:
    """Per retailer shop and trade day: lines, distinct receipts, quantity and amount."""
    return receipts.groupBy("banner", "retailer_shop_code", "day").agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("flow_no").alias("receipts"),
        F.sum("quantity").cast(SUM_QUANTITY_TYPE).alias("quantity"),
        F.sum("amount").cast(SUM_MONEY_TYPE).alias("amount"),
    )


# -- one catch-up run over a folder of line tables ---------------------------


def _scratch(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _wait(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_clean_sale_items_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean every landed item line once; returns the accepted lines (quarantine beside them)."""
    folder = folder or _scratch(spark, "stream-clean")
    _wait(start_clean_sale_items(spark, feed_source(root, "items"), f"{folder}/out", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/out/accepted").select(*SALE_ITEM_COLUMNS)


def _sources(root: str, feeds: tuple[str, ...]) -> dict[str, str]:
    return {feed: feed_source(root, feed) for feed in feeds}


def stream_ingest_drops_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Staged rows of every drop, kept by the ingest stream."""
    folder = folder or _scratch(spark, "stream-ingest")
    sources = _sources(root, ("items", "payments", "products"))
    _wait(start_ingest_drops(spark, sources, f"{folder}/staged", f"{folder}/landing", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/staged").select(*STAGED_COLUMNS, "drop_day", "file_name", "line_no")


def release_held_matches(spark: SparkSession, output: str, landing: str, zone: str = DEFAULT_ZONE) -> None:
    """Write the lines still held back, once no more input will arrive.

    Only the drops not yet passed by their retailer's watermark can hold
    lines; those drops are recomputed without holding.
    """
    land = Landing(spark, landing)
    held = land.drop_days().join(land.watermarks(None).select("banner", "watermark"), "banner").where(
        F.col("drop_day") >= F.col("watermark")
    )
    write_matches(land, held.select("banner", "drop_day"), None, output, zone)


def stream_payment_matching_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Tender matches of every sale line, kept by the matching stream.

    The run processes every line file present, then releases the lines held
    for a following day that will not come in this run.
    """
    folder = folder or _scratch(spark, "stream-match")
    sources = _sources(root, ("items", "payments"))
    _wait(start_payment_matching(spark, sources, f"{folder}/matches", f"{folder}/landing", f"{folder}/checkpoint"))
    release_held_matches(spark, f"{folder}/matches", f"{folder}/landing")
    return spark.read.parquet(f"{folder}/matches").select(
        "banner", F.col("drop_day").cast("date").alias("drop_day"), "file_name", "line_no",
        "tenders", "late_tenders", "first_pay_type",
    )


def stream_daily_shop_totals_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-shop daily paid totals, kept by the totals stream."""
    folder = folder or _scratch(spark, "stream-totals")
    sources = _sources(root, ("items", "payments"))
    _wait(start_daily_shop_totals(spark, sources, f"{folder}/totals", f"{folder}/landing", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/totals").select(
        "banner", "retailer_shop_code", "day", "lines", "receipts", "quantity", "amount"
    )
