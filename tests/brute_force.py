"""A plain-Python model of the cleaning and enrichment rules, for testing.

It reads the same Parquet tables with pyarrow, decodes lines with Python's
GBK codec and applies each rule literally, one line at a time. It shares no
code with the Spark jobs, so agreement between the two is evidence that both
follow the rules.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, InvalidOperation
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

ZONE = ZoneInfo("Asia/Shanghai")
PREFIX = {"items": "实物流水", "payments": "金额流水", "products": "商品档案表", "promotions": None}
TABLE = {
    "items": "pos_item_lines",
    "payments": "pos_pay_lines",
    "products": "product_master_lines",
    "promotions": "promo_lines",
}


def read(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def ymd_date(text: str) -> dt.date | None:
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date() if re.fullmatch(r"\d{8}", text or "") else None
    except ValueError:
        return None


def decoded(root: str, feed: str) -> list[dict]:
    out = []
    for r in read(root, TABLE[feed]):
        prefix = PREFIX[feed]
        if prefix and not r["file_name"].startswith(prefix):
            continue
        body = r["line"]
        if body.endswith(b"\r"):
            body = body[:-1]
        if not body:
            continue
        out.append(
            {
                "banner": r["banner"],
                "drop_day": ymd_date(r["drop_day"]),
                "file_name": r["file_name"],
                "line_no": r["line_no"],
                "text": body.decode("gbk", errors="replace"),
            }
        )
    return out


def key(r: dict) -> tuple:
    return (r["banner"], r["drop_day"], r["file_name"], r["line_no"])


def epoch_ms(local: dt.datetime) -> int:
    return int(local.replace(tzinfo=ZONE).timestamp() * 1000)


def parse_seconds(text: str) -> dt.datetime | None:
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


UNSIGNED = re.compile(r"[0-9]+(\.[0-9]+)?")
SIGNED = re.compile(r"-?[0-9]+(\.[0-9]+)?")


def dec(text: str, places: str) -> Decimal | None:
    try:
        value = Decimal(text).quantize(Decimal(places), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 15 else None


def as_float(text: str) -> float | None:
    if "_" in text:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def price(gross: str, qty: str) -> Decimal | None:
    g, q = as_float(gross), as_float(qty)
    if g is None or q is None or q == 0 or g != g:
        return None
    return Decimal(g / q).quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def judge_item(text: str):
    """(reason, parsed) for one item line."""
    f = text.split("\t")
    if len(f) != 20:
        return "arity", None
    if "流水号" in f[0]:
        return "header", None
    if "NNN" in f[0]:
        return "void", None
    if f[9].startswith("-") or f[11].startswith("-"):
        return "negative", None
    if len(f[2]) < 20:
        return "short_time", None
    t = f[2].replace("/", "-")
    local = parse_seconds(t[:19]) if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[:.]\d{1,3}", t) else None
    if local is None:
        return "bad_time", None
    if len(f[3]) < 4:
        return "shop", None
    q, a = dec(f[9], "0.001"), dec(f[11], "0.01")
    if not UNSIGNED.fullmatch(f[9]) or not UNSIGNED.fullmatch(f[11]) or q is None or a is None:
        return "bad_number", None
    return None, {
        "flow_no": f[0],
        "retailer_shop_code": f[3][:4],
        "good_code": re.sub(r"^0+", "", f[6]),
        "trade_date_time": t[:19],
        "trade_date_timestamp": epoch_ms(local),
        "quantity": q,
        "price": price(f[10], f[9]),
        "amount": a,
        "day": local.date(),
    }


def clean_items(root: str) -> list[dict]:
    out = []
    for r in decoded(root, "items"):
        reason, parsed = judge_item(r["text"])
        if reason is None:
            out.append({**{k: r[k] for k in ("banner", "drop_day", "file_name", "line_no")}, **parsed})
    return out


def quarantine_items(root: str) -> list[tuple]:
    return [(*key(r), judge_item(r["text"])[0]) for r in decoded(root, "items") if judge_item(r["text"])[0]]


def judge_payment(text: str):
    f = text.split("\t")
    if len(f) != 13:
        return "arity", None
    if "流水号" in f[0]:
        return "header", None
    if "NNN" in f[0]:
        return "void", None
    return None, (f[0], f[3])


def clean_payments(root: str) -> list[dict]:
    out = []
    for r in decoded(root, "payments"):
        reason, parsed = judge_payment(r["text"])
        if reason is None:
            out.append({**r, "flow_no_m": parsed[0], "pay_type": parsed[1]})
    return out


def jtrim(s: str) -> str:
    """Java-style trim: characters at or below U+0020 at both ends."""
    i, j = 0, len(s)
    while i < j and s[i] <= " ":
        i += 1
    while j > i and s[j - 1] <= " ":
        j -= 1
    return s[i:j]


def judge_product(text: str):
    f = text.split("\t")
    if len(f) != 78:
        return "arity", None
    if "ABC类别" in f[0]:
        return "header", None
    if jtrim(f[3]) == "":
        return "no_barcode", None
    return None, (re.sub(r"^0+", "", jtrim(f[1])), jtrim(f[3]))


def clean_products(root: str) -> list[dict]:
    out = []
    for r in decoded(root, "products"):
        reason, parsed = judge_product(r["text"])
        if reason is None:
            out.append({**r, "dim_product_code": parsed[0], "bar_code": parsed[1]})
    return out


# name, marker, good, shop, start date, end date, start time, end time, min fields, type, min date length
LAYOUTS = [
    ("price", "进价", 3, 6, 10, 11, 12, 13, 30, "进价售价促销", 11),
    ("combo", "组合优惠", 5, 2, 22, 23, 24, 25, 26, "组合优惠促销", None),
    ("item_total", "商品总额", 7, 4, 16, 17, 18, 19, 20, "商品总额优惠", 15),
    ("storewide", "全场总额", 8, 5, 12, 13, 14, 15, 16, "全场总额优惠", 15),
    ("tier", "等级优惠", 8, 5, 22, 23, 24, 25, 26, "等级促销优惠", 11),
]


def layout_of(name: str):
    for layout in LAYOUTS:
        if layout[1] in name:
            return layout
    return None


def promo_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = text.split(" ")[0].replace("/", "-")
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def promo_minutes(text: str | None) -> int | None:
    if text is None:
        return None
    t = jtrim(text)
    if t in ("", "0"):
        return 0
    if not re.fullmatch(r"\d{1,4}", t):
        return None
    p = t.rjust(4, "0")
    if p == "2400":
        return 1440
    h, m = int(p[:2]), int(p[2:])
    return h * 60 + m if h <= 23 and m <= 59 else None


def instant(d: dt.date | None, minutes: int | None) -> int | None:
    if d is None or minutes is None:
        return None
    return epoch_ms(dt.datetime(d.year, d.month, d.day) + dt.timedelta(minutes=minutes))


def judge_promotion(name: str, text: str):
    """(layout, reason, start_ms, end_ms, good, shop, type); None when the file has no layout."""
    layout = layout_of(name)
    if layout is None:
        return None
    lname, _, g, s, sd, ed, st, et, min_fields, ptype, min_len = layout
    f = text.split("\t")

    def get(i):
        return f[i] if i < len(f) else None

    fallback = lname == "price" and get(11) is not None and len(get(11)) < 5
    d1, d2 = (get(28), get(29)) if fallback else (get(sd), get(ed))
    start = instant(promo_date(d1), promo_minutes(get(st)))
    end = instant(promo_date(d2), promo_minutes(get(et)))
    used_min = 15 if fallback else min_len
    if len(f) < 5:
        reason = "short"
    elif "促销单号" in f[0] or "单据号" in f[0]:
        reason = "header"
    elif len(f) < min_fields:
        reason = "arity"
    elif lname == "combo" and f[g].startswith("G"):
        reason = "group_good"
    elif used_min is not None and (d1 is None or d2 is None or len(d1) < used_min or len(d2) < used_min):
        reason = "date_length"
    elif start is None or end is None:
        reason = "window"
    else:
        reason = None
    good = jtrim(re.sub(r"^0+", "", get(g))) if get(g) is not None else None
    shop = jtrim(get(s)) if get(s) is not None else None
    return lname, reason, start, end, good, shop, ptype


def promotions(root: str, include_item_total: bool = False) -> list[dict]:
    out = []
    for r in decoded(root, "promotions"):
        judged = judge_promotion(r["file_name"], r["text"])
        if judged is None or judged[1] is not None:
            continue
        if judged[0] == "item_total" and not include_item_total:
            continue
        out.append(
            {
                **r,
                "promotion_good_id": judged[4],
                "promotion_shop_id": judged[5],
                "promotion_type": judged[6],
                "promotion_start": judged[2],
                "promotion_end": judged[3],
            }
        )
    return out


def paid_lines_once(root: str) -> dict[tuple, dict]:
    """Line key -> paid line with staged_rows and promoted, by counting matches."""
    pays = Counter((p["banner"], p["drop_day"], p["flow_no_m"]) for p in clean_payments(root))
    prods = Counter((p["banner"], p["drop_day"], p["dim_product_code"]) for p in clean_products(root))
    promos = defaultdict(list)
    for p in promotions(root):
        promos[(p["banner"], p["drop_day"], p["promotion_good_id"], p["promotion_shop_id"])].append(
            (p["promotion_start"], p["promotion_end"])
        )
    out = {}
    for it in clean_items(root):
        t = pays[(it["banner"], it["drop_day"], it["flow_no"])]
        if t == 0:
            continue
        b = prods[(it["banner"], it["drop_day"], it["good_code"])] or 1
        windows = promos[(it["banner"], it["drop_day"], it["good_code"], it["retailer_shop_code"])]
        ts = it["trade_date_timestamp"]
        out[key(it)] = {
            **it,
            "staged_rows": t * b,
            "promoted": int(any(s <= ts <= e for s, e in windows)),
        }
    return out


def daily_final_row_count(root: str) -> int:
    """Number of daily final rows, by multiplying match counts per paid staged row."""
    pays = Counter((p["banner"], p["drop_day"], p["flow_no_m"]) for p in clean_payments(root))
    prods = Counter((p["banner"], p["drop_day"], p["dim_product_code"]) for p in clean_products(root))
    pmap = Counter((r["banner_code"], r["gid"]) for r in read(root, "product_map"))
    smap = Counter((r["banner_id"], r["banner_shop_code"]) for r in read(root, "shop_map"))
    promos = defaultdict(list)
    for p in promotions(root):
        promos[(p["banner"], p["drop_day"], p["promotion_good_id"], p["promotion_shop_id"])].append(
            (p["promotion_start"], p["promotion_end"])
        )
    total = 0
    for it in clean_items(root):
        t = pays[(it["banner"], it["drop_day"], it["flow_no"])]
        if t == 0:
            continue
        b = prods[(it["banner"], it["drop_day"], it["good_code"])] or 1
        pm = pmap[(it["banner"], it["good_code"])] or 1
        sm = smap[(it["banner"], it["retailer_shop_code"])] or 1
        ts = it["trade_date_timestamp"]
        pr = sum(
            1 for s, e in promos[(it["banner"], it["drop_day"], it["good_code"], it["retailer_shop_code"])]
            if s <= ts <= e
        ) or 1
        total += t * b * pm * sm * pr
    return total
