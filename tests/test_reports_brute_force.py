"""More reports against plain-Python computations over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal

import brute_force as bf

from tillwright.plans import feeds, lines, promotion_jobs, sales


def rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_returns_by_shop_day(spark, table_root):
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in bf.decoded(table_root, "items"):
        f = r["text"].split("\t")
        if len(f) != 20 or "流水号" in f[0] or "NNN" in f[0] or not f[9].startswith("-"):
            continue
        if len(f[2]) < 20 or len(f[3]) < 4 or not bf.SIGNED.fullmatch(f[9]) or not bf.SIGNED.fullmatch(f[11]):
            continue
        t = f[2].replace("/", "-")
        local = bf.parse_seconds(t[:19]) if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[:.]\d{1,3}", t) else None
        if local is None:
            continue
        acc = want[(r["banner"], f[3][:4], local.date())]
        acc[0] += 1
        acc[1] += bf.dec(f[9], "0.001")
        acc[2] += bf.dec(f[11], "0.01")
    got = {(r[0], r[1], r[2]): [r[3], r[4], r[5]] for r in feeds.returns_by_shop_day(spark, table_root).collect()}
    assert got == {k: v for k, v in want.items()}


def test_normalize_fractional_times(spark, table_root):
    want = Counter()
    for r in bf.decoded(table_root, "items"):
        f = r["text"].split("\t")
        if len(f) < 3 or "流水号" in f[0]:
            continue
        sec = f[2][:-4] if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}", f[2]) else None
        local = bf.parse_seconds(sec) if sec else None
        want[(*bf.key(r), f[2], sec, bf.epoch_ms(local) if local else None)] += 1
    assert rows(feeds.normalize_fractional_times(spark, table_root)) == want


def test_unpaid_receipts(spark, table_root):
    items = bf.clean_items(table_root)
    pays = bf.clean_payments(table_root)
    pay_drops = defaultdict(set)
    for p in pays:
        pay_drops[(p["banner"], p["flow_no_m"])].add(p["drop_day"])
    groups = defaultdict(lambda: [0, Decimal(0)])
    for it in items:
        g = groups[(it["banner"], it["drop_day"], it["flow_no"])]
        g[0] += 1
        g[1] += it["amount"]
    want = Counter()
    for (banner, drop, flow), (n, amount) in groups.items():
        drops = pay_drops[(banner, flow)]
        if drop in drops:
            continue
        first = min(drops) if drops else None
        want[(banner, drop, flow, n, amount, first is not None, first)] += 1
    assert rows(feeds.unpaid_receipts(spark, table_root)) == want


def test_receipt_number_collisions(spark, table_root):
    groups = defaultdict(list)
    for it in bf.clean_items(table_root):
        groups[(it["banner"], it["flow_no"])].append(it)
    want = Counter()
    for (banner, flow), its in groups.items():
        shops = len({i["retailer_shop_code"] for i in its})
        days = len({i["day"] for i in its})
        drops = len({i["drop_day"] for i in its})
        if shops > 1 or days > 1 or drops > 1:
            want[(banner, flow, shops, days, drops, len(its))] += 1
    assert rows(feeds.receipt_number_collisions(spark, table_root)) == want


def test_late_lines_report(spark, table_root):
    groups = defaultdict(lambda: [0, Decimal(0)])
    for it in bf.clean_items(table_root):
        if it["day"] != it["drop_day"]:
            g = groups[(it["banner"], it["drop_day"], it["day"])]
            g[0] += 1
            g[1] += it["amount"]
    want = Counter((b, d, day, n, a, (d - day).days) for (b, d, day), (n, a) in groups.items())
    assert rows(feeds.late_lines_report(spark, table_root)) == want


def _snapshots(root):
    groups = defaultdict(list)
    for p in bf.promotions(root):
        groups[(p["banner"], p["drop_day"], p["promotion_good_id"], p["promotion_shop_id"])].append(p)
    return groups


def test_merge_promotion_windows(spark, table_root):
    want = Counter()
    for key, ps in _snapshots(table_root).items():
        ps = sorted(ps, key=lambda p: (p["promotion_start"], p["promotion_end"]))
        current = None
        for p in ps:
            if current and p["promotion_start"] <= current[1]:
                current[1] = max(current[1], p["promotion_end"])
                current[2] += 1
                current[3].add(p["promotion_type"])
            else:
                if current:
                    want[(*key, current[0], current[1], current[2], tuple(sorted(current[3])))] += 1
                current = [p["promotion_start"], p["promotion_end"], 1, {p["promotion_type"]}]
        want[(*key, current[0], current[1], current[2], tuple(sorted(current[3])))] += 1
    got = Counter(
        (*r[:6], r[6], tuple(r[7])) for r in promotion_jobs.merge_promotion_windows(spark, table_root).collect()
    )
    assert got == want


def test_promotion_overlap_report(spark, table_root):
    want = Counter()
    for key, ps in _snapshots(table_root).items():
        for a in ps:
            for b in ps:
                if (a["file_name"], a["line_no"]) >= (b["file_name"], b["line_no"]):
                    continue
                lo = max(a["promotion_start"], b["promotion_start"])
                hi = min(a["promotion_end"], b["promotion_end"])
                if lo <= hi:
                    want[(*key, a["file_name"], a["line_no"], b["file_name"], b["line_no"], hi - lo)] += 1
    assert rows(promotion_jobs.promotion_overlap_report(spark, table_root)) == want


def test_promotion_snapshot_changes(spark, table_root):
    counts = defaultdict(Counter)
    for p in bf.promotions(table_root):
        ident = (p["promotion_type"], p["promotion_good_id"], p["promotion_shop_id"], p["promotion_start"], p["promotion_end"])
        counts[(p["banner"], p["drop_day"])][ident] += 1
    days = defaultdict(set)
    for r in bf.read(table_root, "promo_lines"):
        days[r["banner"]].add(bf.ymd_date(r["drop_day"]))
    want = Counter()
    for banner, ds in days.items():
        ordered = sorted(ds)
        for prev, day in zip(ordered, ordered[1:]):
            before, after = counts[(banner, prev)], counts[(banner, day)]
            for ident in set(before) | set(after):
                b, a = before[ident], after[ident]
                if a != b:
                    change = "added" if b == 0 else "removed" if a == 0 else "count_changed"
                    want[(banner, day, *ident, change, b, a)] += 1
    assert rows(promotion_jobs.promotion_snapshot_changes(spark, table_root)) == want


def test_active_promotions_at(spark, table_root):
    at = "2024-06-10 12:00:00"
    at_ms = bf.epoch_ms(dt.datetime(2024, 6, 10, 12))
    latest = {}
    for r in bf.read(table_root, "promo_lines"):
        d = bf.ymd_date(r["drop_day"])
        if d <= dt.date(2024, 6, 10):
            latest[r["banner"]] = max(latest.get(r["banner"], d), d)
    want = Counter(
        (p["banner"], p["drop_day"], p["promotion_good_id"], p["promotion_shop_id"], p["promotion_type"],
         p["promotion_start"], p["promotion_end"])
        for p in bf.promotions(table_root)
        if latest.get(p["banner"]) == p["drop_day"] and p["promotion_start"] <= at_ms <= p["promotion_end"]
    )
    assert rows(promotion_jobs.active_promotions_at(spark, table_root, at)) == want


def test_product_barcode_conflicts(spark, table_root):
    sets = defaultdict(set)
    for p in bf.clean_products(table_root):
        sets[(p["banner"], p["dim_product_code"])].add((p["drop_day"], p["bar_code"]))
    want = Counter()
    for (banner, good), pairs in sets.items():
        by_day = defaultdict(set)
        for day, code in pairs:
            by_day[day].add(code)
        previous = None
        for day in sorted(by_day):
            codes = tuple(sorted(by_day[day]))
            if len(codes) > 1:
                want[(banner, day, good, "multiple", codes, None)] += 1
            if previous is not None and previous != codes:
                want[(banner, day, good, "changed", codes, previous)] += 1
            previous = codes
    got = Counter(
        (r[0], r[1], r[2], r[3], tuple(r[4]), tuple(r[5]) if r[5] is not None else None)
        for r in feeds.product_barcode_conflicts(spark, table_root).collect()
    )
    assert got == want


def test_build_staged_sales_range(spark, small_root):
    banner, start, end = "BN11", dt.date(2024, 6, 5), dt.date(2024, 6, 8)
    items = [i for i in bf.clean_items(small_root) if i["banner"] == banner and start <= i["drop_day"] <= end]
    pays = Counter(
        p["flow_no_m"] for p in bf.clean_payments(small_root) if p["banner"] == banner and start <= p["drop_day"] <= end
    )
    prods = Counter(p["dim_product_code"] for p in bf.clean_products(small_root) if p["banner"] == banner and p["drop_day"] == end)
    want = sum(max(pays[i["flow_no"]], 1) * max(prods[i["good_code"]], 1) for i in items)
    staged = sales.build_staged_sales(spark, small_root, banner, start, end)
    assert staged.count() == want
    assert staged.where("is_useful = 1").count() == sum(
        pays[i["flow_no"]] * max(prods[i["good_code"]], 1) for i in items
    )


def test_canonical_shop_daily_sales(spark, small_root):
    shops = defaultdict(set)
    for r in bf.read(small_root, "shop_map"):
        if r["shop_code"] is not None:
            shops[(r["banner_id"], r["banner_shop_code"])].add(r["shop_code"])
    groups = defaultdict(lambda: [set(), 0, Decimal(0)])
    for line in bf.paid_lines_once(small_root).values():
        for code in shops.get((line["banner"], line["retailer_shop_code"])) or {None}:
            g = groups[(code, line["day"])]
            g[0].add(line["banner"])
            g[1] += 1
            g[2] += line["amount"]
    want = Counter((k[0], k[1], len(v[0]), v[1], v[2]) for k, v in groups.items())
    assert rows(lines.canonical_shop_daily_sales(spark, small_root)) == want


def test_top_goods_by_shop(spark, small_root):
    sums = defaultdict(lambda: defaultdict(Decimal))
    for line in bf.paid_lines_once(small_root).values():
        sums[(line["banner"], line["retailer_shop_code"])][line["good_code"]] += line["amount"]
    want = Counter()
    for (banner, shop), goods in sums.items():
        ranked = sorted(goods.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for rank, (good, amount) in enumerate(ranked, 1):
            want[(banner, shop, rank, good, amount)] += 1
    assert rows(lines.top_goods_by_shop(spark, small_root)) == want


def test_unreadable_bytes_report(spark, table_root):
    want = defaultdict(list)
    for feed in ("items", "payments", "products", "promotions"):
        for r in bf.decoded(table_root, feed):
            if "�" in r["text"]:
                want[(feed, r["banner"], r["drop_day"], r["file_name"])].append(r["line_no"])
    expected = Counter((*k, len(v), min(v)) for k, v in want.items())
    assert rows(feeds.unreadable_bytes_report(spark, table_root)) == expected


def test_drop_completeness_check(spark, small_root):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in feeds.drop_completeness_check(spark, small_root).collect()}
    assert got[("BN53", dt.date(2024, 6, 12), "items")] == (0, False)
    assert got[("BN27", dt.date(2024, 6, 9), "products")] == (0, False)
    assert got[("BN11", dt.date(2024, 6, 12), "items")][1]
    banners = {r["banner"] for r in bf.read(small_root, "pos_item_lines")}
    assert len(got) == len(banners) * 14 * 4
    assert feeds.drop_completeness_check(spark, small_root, "20240610", "20240601").count() == 0


def _paid(root):
    return list(bf.paid_lines_once(root).values())


def test_daily_shop_sales(spark, table_root):
    groups = defaultdict(list)
    for line in _paid(table_root):
        groups[(line["banner"], line["retailer_shop_code"], line["day"])].append(line)
    want = Counter(
        (*k, len(v), len({x["flow_no"] for x in v}), sum(x["quantity"] for x in v), sum(x["amount"] for x in v))
        for k, v in groups.items()
    )
    assert rows(lines.daily_shop_sales(spark, table_root)) == want


def test_promotion_share_by_day(spark, table_root):
    groups = defaultdict(list)
    for line in _paid(table_root):
        groups[(line["banner"], line["day"])].append(line)
    want = Counter()
    for k, v in groups.items():
        amount = sum(x["amount"] for x in v)
        promoted = [x for x in v if x["promoted"] == 1]
        p_amount = sum((x["amount"] for x in promoted), Decimal(0))
        share = float(p_amount) / float(amount) if amount != 0 else None
        want[(*k, len(v), amount, len(promoted), p_amount, share)] += 1
    got = Counter(
        (r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in lines.promotion_share_by_day(spark, table_root).collect()
    )
    assert got == want


def test_receipt_baskets_and_hourly_traffic(spark, table_root):
    baskets, hours = defaultdict(list), defaultdict(list)
    for line in _paid(table_root):
        baskets[(line["banner"], line["drop_day"], line["flow_no"])].append(line)
        hours[(line["banner"], line["retailer_shop_code"], line["day"], int(line["trade_date_time"][11:13]))].append(line)
    want_baskets = Counter(
        (*k, len(v), len({x["good_code"] for x in v}), sum(x["quantity"] for x in v), sum(x["amount"] for x in v),
         min(x["trade_date_time"] for x in v))
        for k, v in baskets.items()
    )
    want_hours = Counter((*k, len({x["flow_no"] for x in v}), len(v)) for k, v in hours.items())
    assert rows(lines.receipt_baskets(spark, table_root)) == want_baskets
    assert rows(lines.hourly_traffic(spark, table_root)) == want_hours


def test_good_sales_and_promotion_effect(spark, table_root):
    per_day, per_good = defaultdict(list), defaultdict(list)
    for line in _paid(table_root):
        per_day[(line["banner"], line["good_code"], line["day"])].append(line)
        per_good[(line["banner"], line["good_code"])].append(line)
    want_days = Counter(
        (*k, len(v), len({x["flow_no"] for x in v}), sum(x["quantity"] for x in v), sum(x["amount"] for x in v))
        for k, v in per_day.items()
    )
    want_effect = Counter()
    for k, v in per_good.items():
        p = [x for x in v if x["promoted"] == 1]
        r = [x for x in v if x["promoted"] == 0]
        want_effect[(*k, len(p), sum((x["quantity"] for x in p), Decimal("0.000")), sum((x["amount"] for x in p), Decimal("0.00")),
                     len(r), sum((x["quantity"] for x in r), Decimal("0.000")), sum((x["amount"] for x in r), Decimal("0.00")))] += 1
    assert rows(lines.good_daily_sales(spark, table_root)) == want_days
    assert rows(lines.promotion_effect_by_good(spark, table_root)) == want_effect


def test_pay_type_mix(spark, table_root):
    groups = defaultdict(list)
    for p in bf.clean_payments(table_root):
        groups[(p["banner"], p["drop_day"], p["pay_type"])].append(p["flow_no_m"])
    want = Counter((*k, len(v), len(set(v))) for k, v in groups.items())
    assert rows(feeds.pay_type_mix(spark, table_root)) == want


def test_build_final_sales_range_count(spark, table_root):
    banner, start, end = "BN11", dt.date(2024, 6, 5), dt.date(2024, 6, 8)
    items = [i for i in bf.clean_items(table_root) if i["banner"] == banner and start <= i["drop_day"] <= end]
    pays = Counter(
        p["flow_no_m"] for p in bf.clean_payments(table_root) if p["banner"] == banner and start <= p["drop_day"] <= end
    )
    prods = Counter(
        p["dim_product_code"] for p in bf.clean_products(table_root) if p["banner"] == banner and p["drop_day"] == end
    )
    pmap = Counter(r["gid"] for r in bf.read(table_root, "product_map") if r["banner_code"] == banner)
    smap = Counter(r["banner_shop_code"] for r in bf.read(table_root, "shop_map") if r["banner_id"] == banner)
    promos = defaultdict(list)
    for p in bf.promotions(table_root):
        if p["banner"] == banner and p["drop_day"] == end:
            promos[(p["promotion_good_id"], p["promotion_shop_id"])].append((p["promotion_start"], p["promotion_end"]))
    want = promoted = 0
    for it in items:
        ts = it["trade_date_timestamp"]
        hits = sum(1 for s, e in promos[(it["good_code"], it["retailer_shop_code"])] if s <= ts <= e)
        n = pays[it["flow_no"]] * max(prods[it["good_code"]], 1) * max(pmap[it["good_code"]], 1) * max(
            smap[it["retailer_shop_code"]], 1
        )
        want += n * max(hits, 1)
        promoted += n * hits
    final = sales.build_final_sales(spark, table_root, banner, start, end)
    assert final.count() == want
    assert final.where("promotion = 1").count() == promoted
