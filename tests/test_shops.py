"""Shop reports against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import brute_force as bf
import pytest

from tillwright.plans import lines, shops

CENT = Decimal("0.01")


def paid_lines(root):
    paid = {(p["banner"], p["drop_day"], p["flow_no_m"]) for p in bf.clean_payments(root)}
    return [r for r in bf.clean_items(root) if (r["banner"], r["drop_day"], r["flow_no"]) in paid]


def test_gross_margin(spark, table_root):
    costs = defaultdict(dict)
    for r in bf.decoded(table_root, "products"):
        f = r["text"].split("\t")
        if bf.judge_product(r["text"])[0] is None and re.fullmatch(r"[0-9]+(\.[0-9]+)?", bf.jtrim(f[6])):
            own = costs[r["banner"], bf.jtrim(f[1]).lstrip("0")]
            own[r["drop_day"]] = max(own.get(r["drop_day"], Decimal(0)), Decimal(bf.jtrim(f[6])))
    want = defaultdict(lambda: [Decimal(0)] * 3)
    for r in paid_lines(table_root):
        own, day = costs.get((r["banner"], r["good_code"])), want[r["banner"], r["retailer_shop_code"], r["day"]]
        if own is None:
            day[2] += r["amount"]
        else:
            upto = [d for d in own if d <= r["day"]]
            day[0] += r["amount"]
            day[1] += r["quantity"] * own[max(upto) if upto else min(own)]
    want = {k: (a, (c := cost.quantize(CENT, ROUND_HALF_UP)), a - c, other) for k, (a, cost, other) in want.items()}
    got = shops.gross_margin_by_shop_day(spark, table_root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    totals = {tuple(r)[:3]: r["amount"] for r in lines.daily_shop_sales(spark, table_root).collect()}
    assert {tuple(r)[:3]: r["amount"] + r["uncosted_amount"] for r in got} == totals


def test_cost_periods(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [("B", day(n), "g", Decimal(c)) for n, c in ((2, 5), (3, 5), (6, 7), (7, 5))] + [("B", day(4), "h", Decimal(1))]
    costs = spark.createDataFrame(rows, "banner string, drop_day date, good_code string, unit_cost decimal(18,6)")
    got = {tuple(r)[1:] for r in shops.cost_periods(costs).collect()}
    assert got == {("g", 5, None, day(6)), ("g", 7, day(6), day(7)), ("g", 5, day(7), None), ("h", 1, None, None)}


def gaps(sold):
    """Unlikely gaps in ``sold`` lines, found day by day."""
    baskets, with_good, amounts = defaultdict(set), defaultdict(set), Counter()
    for r in sold:
        shop, basket = (r["banner"], r["retailer_shop_code"]), (r["day"], r["drop_day"], r["flow_no"])
        baskets[shop].add(basket)
        with_good[*shop, r["good_code"]].add(basket)
        amounts[*shop, r["good_code"]] += r["amount"]
    found = {}
    for good, own in with_good.items():
        sizes = Counter(b[0] for b in baskets[good[:2]])
        sale_days = {b[0] for b in own}
        days = sorted(d for d in sizes if d >= min(sale_days))
        every, gap = sum(sizes[d] for d in days), []
        for day in [*days, None]:
            if day is not None and day not in sale_days:
                gap.append(day)
            elif gap:
                missed = sum(sizes[d] for d in gap)
                chance = ((every - missed) / every) ** (len(own) - 1)
                if chance < 0.01:
                    lost = float(amounts[good]) * missed / (every - missed)
                    found[*good, gap[0]] = (gap[-1], len(gap), pytest.approx(chance), pytest.approx(lost))
                gap = []
    return found


def test_out_of_stock(spark, table_root):
    want = gaps(paid_lines(table_root))
    got = shops.out_of_stock_suspects(spark, table_root).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want and len(got) == len(want)


def test_planted_gaps(spark, monkeypatch):
    # Made-up sales: "milk" is missing in the middle and at the end, "rare" sells too seldom to tell.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    sold = [
        {"banner": "B", "retailer_shop_code": "1", "day": day(n), "drop_day": day(n), "flow_no": str(k), "good_code": good, "amount": Decimal("2.50")}
        for n in range(0, 40, 2) for k in range(6)
        for good in ("bread", *["milk"] * (n not in (10, 12, 14, 36, 38)), *["rare"] * (n == 4 and k == 0))
    ]
    schema = "banner string, retailer_shop_code string, day date, drop_day date, flow_no string, good_code string, amount decimal(18,2)"
    frame = spark.createDataFrame([tuple(r.values()) for r in sold], schema)
    monkeypatch.setattr(shops, "paid_items", lambda *_: frame)
    got = shops.out_of_stock_suspects(spark, "").collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == gaps(sold)
    assert {(r["good_code"], r["first_day"], r["last_day"], r["days"]) for r in got} == {("milk", day(10), day(14), 3), ("milk", day(36), day(38), 2)}
