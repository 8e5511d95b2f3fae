"""Promotion files: routing, validity windows, normalisation and quarantine.

Five file layouts carry promotions. A file's layout is the first marker its
name contains, in the order of :data:`LAYOUTS`; files that match none (shop
lists, bundle definitions) take part in no promotion query. All layouts are
handled by one scan: the layouts are a small table of field positions,
broadcast-joined to the lines by layout name, so each expression is a plain
field lookup. That is equivalent to a union of per-layout projections but
reads the lines once and keeps generated code small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import (
    arity_sql,
    field_sql,
    promotion_date_sql,
    promotion_instant_sql,
    promotion_minutes_sql,
    split_sql,
    strip_zeros_sql,
    trim_sql,
    with_computed,
)
from tillwright.functions.times import DEFAULT_ZONE
from tillwright.sources.decode import LINEAGE


@dataclass(frozen=True)
class Layout:
    """Where one promotion layout keeps its fields (zero-based positions)."""

    name: str
    marker: str
    good: int
    shop: int
    start_date: int
    end_date: int
    start_time: int
    end_time: int
    min_fields: int
    promotion_type: str
    min_date_length: int | None


# Promotion layouts in routing order: file-name marker, field positions of
# good, shop, start/end date and start/end time, minimum field count, the
# promotion_type label, and the minimum length of the date fields.
# price      进价       good f3  shop f6  dates f10 f11  times f12 f13  min 30  进价售价促销
# combo      组合优惠   good f5  shop f2  dates f22 f23  times f24 f25  min 26  组合优惠促销
# item_total 商品总额   good f7  shop f4  dates f16 f17  times f18 f19  min 20  商品总额优惠
# storewide  全场总额   good f8  shop f5  dates f12 f13  times f14 f15  min 16  全场总额优惠
# tier       等级优惠   good f8  shop f5  dates f22 f23  times f24 f25  min 26  等级促销优惠
LAYOUTS = (
    Layout("price", "进价", 3, 6, 10, 11, 12, 13, 30, "进价售价促销", 11),
    Layout("combo", "组合优惠", 5, 2, 22, 23, 24, 25, 26, "组合优惠促销", None),
    Layout("item_total", "商品总额", 7, 4, 16, 17, 18, 19, 20, "商品总额优惠", 15),
    Layout("storewide", "全场总额", 8, 5, 12, 13, 14, 15, 16, "全场总额优惠", 15),
    Layout("tier", "等级优惠", 8, 5, 22, 23, 24, 25, 26, "等级促销优惠", 11),
)

# Price promotions fall back to these date fields when f11 is under five
# characters; the fallback dates must then be at least 15 characters.
PRICE_FALLBACK_START, PRICE_FALLBACK_END = 28, 29
PRICE_FALLBACK_TRIGGER = 5
PRICE_FALLBACK_MIN_DATE_LENGTH = 15

# Header markers in f0 of promotion files ("promotion number", "document number").
PROMOTION_HEADERS = ("促销单号", "单据号")

# Combo goods that start with this letter are bundle groups, not goods.
GROUP_GOOD_PREFIX = "G"

PROMOTION_REASONS = ("short", "header", "arity", "group_good", "date_length", "window")

PROMOTION_COLUMNS = [
    "promotion_code",
    "promotion_good_id",
    "promotion_shop_id",
    "promotion_type",
    "promotion_start",
    "promotion_end",
    "promotion_banner",
    "promotion_banner_code",
]


def layout_of_sql(file_name: str = "file_name") -> str:
    """Layout name of a promotion file (first marker its name contains), or null."""
    cases = " ".join(f"WHEN contains({file_name}, '{l.marker}') THEN '{l.name}'" for l in LAYOUTS)
    return f"CASE {cases} END"


def layout_of(file_name: str = "file_name") -> Column:
    """Column of :func:`layout_of_sql`."""
    return F.expr(layout_of_sql(file_name))


_LAYOUT_SCHEMA = (
    "layout string, good_idx int, shop_idx int, start_date_idx int, end_date_idx int, "
    "start_time_idx int, end_time_idx int, min_fields int, min_date_length int, promotion_type string"
)


def layout_table(spark) -> DataFrame:
    """:data:`LAYOUTS` as a five-row table, joined to lines by layout name."""
    rows = [
        (l.name, l.good, l.shop, l.start_date, l.end_date, l.start_time, l.end_time, l.min_fields,
         l.min_date_length, l.promotion_type)
        for l in LAYOUTS
    ]
    return spark.createDataFrame(rows, _LAYOUT_SCHEMA)


def route_promotion_files(promo_lines: DataFrame) -> DataFrame:
    """One row per promotion file with its layout and count of non-empty lines."""
    return (
        promo_lines.groupBy("banner", "drop_day", "file_name")
        .agg(F.count(F.when(F.length("line") > 0, 1)).alias("lines"))
        .selectExpr(
            "banner",
            "to_date(drop_day, 'yyyyMMdd') AS drop_day",
            "file_name",
            f"{layout_of_sql()} AS layout",
            "lines",
        )
    )


def routed_promotion_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines of files that have a layout, with split fields and layout positions.

    The layout table has five rows, so broadcasting it is always safe; every
    layout-dependent expression below is then a plain field lookup.
    """
    layouts = F.broadcast(layout_table(decoded.sparkSession))
    return (
        decoded.selectExpr(*LINEAGE, "text", f"{layout_of_sql()} AS layout")
        .where("layout IS NOT NULL")
        .join(layouts, "layout")
        .transform(lambda df: with_computed(df, f=split_sql()))
    )


_IS_HEADER = " OR ".join(f"contains({field_sql(0)}, '{h}')" for h in PROMOTION_HEADERS)


def with_windows(routed: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``start_ms`` / ``end_ms``: date plus hour-minute of each end, in ``zone``.

    Price rows read their dates from f28/f29 when f11 is under five
    characters, and those fallback dates must be at least 15 characters.
    """
    fallback = (
        f"coalesce(layout = 'price' AND length({field_sql('end_date_idx')}) < {PRICE_FALLBACK_TRIGGER}, false)"
    )
    dated = with_computed(
        with_computed(routed, fallback=fallback),
        start_date_raw=field_sql(f"CASE WHEN fallback THEN {PRICE_FALLBACK_START} ELSE start_date_idx END"),
        end_date_raw=field_sql(f"CASE WHEN fallback THEN {PRICE_FALLBACK_END} ELSE end_date_idx END"),
        date_min_length=f"CASE WHEN fallback THEN {PRICE_FALLBACK_MIN_DATE_LENGTH} ELSE min_date_length END",
        start_minutes=promotion_minutes_sql(field_sql("start_time_idx")),
        end_minutes=promotion_minutes_sql(field_sql("end_time_idx")),
    )
    return with_computed(
        dated,
        start_ms=promotion_instant_sql(promotion_date_sql("start_date_raw"), "start_minutes", zone),
        end_ms=promotion_instant_sql(promotion_date_sql("end_date_raw"), "end_minutes", zone),
    )


def promotion_windows(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Start and end instants of every routed, non-header line with five or more fields."""
    routed = routed_promotion_lines(decoded).where(f"{arity_sql()} >= 5 AND NOT ({_IS_HEADER})")
    return with_windows(routed, zone).select(*LINEAGE, "layout", "start_ms", "end_ms")


PROMOTION_REJECT_REASON = f"""CASE
    WHEN {arity_sql()} < 5 THEN 'short'
    WHEN {_IS_HEADER} THEN 'header'
    WHEN {arity_sql()} < min_fields THEN 'arity'
    WHEN layout = 'combo' AND startswith({field_sql('good_idx')}, '{GROUP_GOOD_PREFIX}') THEN 'group_good'
    WHEN date_min_length IS NOT NULL AND coalesce(
        length(start_date_raw) < date_min_length OR length(end_date_raw) < date_min_length, true) THEN 'date_length'
    WHEN start_ms IS NULL OR end_ms IS NULL THEN 'window'
END"""


def judged_promotions(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Routed promotion lines with windows and ``reject_reason``."""
    return with_computed(with_windows(routed_promotion_lines(decoded), zone), reject_reason=PROMOTION_REJECT_REASON)


def normalize_promotions(decoded: DataFrame, include_item_total: bool = False, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One promotion row per accepted line of every drop, keyed by good, shop and window.

    The good is zero-stripped then trimmed, the shop trimmed; both banner
    columns hold the retailer. ``include_item_total`` opts in the per-product
    spend layout, which the daily load ignores. Repeats stay.
    """
    judged = judged_promotions(decoded, zone).where("reject_reason IS NULL")
    if not include_item_total:
        judged = judged.where("layout <> 'item_total'")
    return judged.selectExpr(
        *LINEAGE,
        "CAST(NULL AS string) AS promotion_code",
        f"{trim_sql(strip_zeros_sql(field_sql('good_idx')))} AS promotion_good_id",
        f"{trim_sql(field_sql('shop_idx'))} AS promotion_shop_id",
        "promotion_type",
        "start_ms AS promotion_start",
        "end_ms AS promotion_end",
        "banner AS promotion_banner",
        "banner AS promotion_banner_code",
    )


def quarantine_promotions(decoded: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Routed promotion lines (item total included) that normalisation rejects."""
    return (
        judged_promotions(decoded, zone)
        .where("reject_reason IS NOT NULL")
        .selectExpr(*LINEAGE, "layout", "reject_reason AS reason", "text")
    )
