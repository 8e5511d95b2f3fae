"""Reports on goods and receipts against plain-Python versions over the same tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import brute_force as bf
import pytest

from tillwright.operators import name_match, payments
from tillwright.plans import feeds, goods, lines


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def master_records(root):
    for r in bf.decoded(root, "products"):
        f = r["text"].split("\t")
        if bf.judge_product(r["text"])[0] is None:
            yield r["banner"], r["drop_day"], bf.jtrim(f[1]).lstrip("0"), bf.jtrim(f[3]), f[2], bf.jtrim(f[5])


def test_master_history(spark, table_root):
    held = defaultdict(set)
    for banner, day, code, bar, name, price in master_records(table_root):
        held[banner, day].add((code, bar, bf.jtrim(name), price))
    found = goods.product_master_history(spark, table_root).collect()
    assert len({tuple(r)[:6] for r in found}) == len(found)
    # The rows valid on the day of a snapshot are that snapshot.
    for (banner, day), records in held.items():
        valid = [r for r in found if r["banner"] == banner and r["valid_from"] <= day and (r["valid_to"] is None or day <= r["valid_to"])]
        assert Counter(tuple(r)[1:5] for r in valid) == Counter(records)
    # Periods of one record never meet, and end where a snapshot without it begins.
    for r in found:
        days = sorted(d for b, d in held if b == r["banner"])
        if r["valid_to"] is not None:
            after = r["valid_to"] + dt.timedelta(days=1)
            assert after in days and tuple(r)[1:5] not in held[r["banner"], after]


def test_tender_amounts_that_do_not_add_up(spark, table_root):
    sold, paid = defaultdict(Decimal), defaultdict(lambda: [Decimal(0), 0])
    for r in bf.clean_items(table_root):
        sold[r["banner"], r["drop_day"], r["flow_no"]] += r["amount"]
    for r in bf.decoded(table_root, "payments"):
        f = r["text"].split("\t")
        if len(f) == 13 and "流水号" not in f[0] and "NNN" not in f[0]:
            own = paid[r["banner"], r["drop_day"], f[0]]
            if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", f[4]):
                own[0] += Decimal(f[4]).quantize(Decimal("0.01"), ROUND_HALF_UP)
            else:
                own[1] += 1
    want = {(*k, sold[k], p, p - sold[k], bad) for k, (p, bad) in paid.items() if k in sold and (p != sold[k] or bad)}
    assert set(map(tuple, feeds.reconcile_tender_amounts(spark, table_root).collect())) == want and want


def test_amounts_are_read_as_plain_numbers(spark):
    # Made-up amounts.
    texts = {"1.005": "1.01", "-1.0049999": "-1.00", "7": "7.00", "1e3": None, " 1": None, ".5": None, "1.": None, "": None, "1\r": None, "0.0449": "0.04"}
    lines_ = [("B", dt.date(2024, 1, 1), "f", n, "\t".join(["r", "1", "t", "c", text] + [""] * 8)) for n, text in enumerate(texts)]
    decoded = spark.createDataFrame(lines_, "banner string, drop_day date, file_name string, line_no long, text string")
    got = [r["tender"] for r in payments.tender_amounts(decoded).collect()]
    assert got == [None if v is None else Decimal(v) for v in texts.values()]


def paid_lines(root):
    paid = {(p["banner"], p["drop_day"], p["flow_no_m"]) for p in bf.clean_payments(root)}
    return [r for r in bf.clean_items(root) if (r["banner"], r["drop_day"], r["flow_no"]) in paid]


def test_goods_bought_together(spark, table_root):
    baskets = defaultdict(set)
    for r in paid_lines(table_root):
        baskets[r["banner"], r["drop_day"], r["flow_no"]].add(r["good_code"])
    one, two, every = Counter(), Counter(), Counter()
    for (banner, *_), own in baskets.items():
        every[banner] += 1
        one.update((banner, g) for g in own)
        two.update((banner, *pair) for pair in combinations(sorted(own), 2))
    want = {
        (b, x, y): (n, one[b, x], one[b, y], pytest.approx(n * every[b] / (one[b, x] * one[b, y])))
        for (b, x, y), n in two.items() if n > 1
    }
    got = goods.goods_bought_together(spark, table_root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_pairs_of_a_large_basket(spark, monkeypatch):
    monkeypatch.setattr(goods, "BASKET_BLOCK", 7)
    rng = random.Random(1)
    baskets = {0: {f"g{n}" for n in range(100)}} | {n: {f"g{rng.randrange(120)}" for _ in range(6)} for n in range(1, 60)}
    frame = spark.createDataFrame([("B", n, g) for n, own in baskets.items() for g in own], "banner string, basket int, good_code string")
    want = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    got = goods.pairs_in_baskets(frame, ["banner", "basket"], "banner").collect()
    assert {(r["good_a"], r["good_b"]): r["baskets"] for r in got} == {p: n for p, n in want.items() if n > 1}


def test_prices_across_retailers(spark, table_root):
    codes = defaultdict(set)
    for m in bf.read(table_root, "product_map"):
        if m["product_code"] is not None:
            codes[m["banner_code"], m["gid"]].add(m["product_code"])
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in paid_lines(table_root):
        if r["quantity"] > 0:
            for code in codes[r["banner"], r["good_code"]]:
                own = sums[code, r["day"], r["banner"]]
                own[0] += r["quantity"]
                own[1] += r["amount"]
    prices = defaultdict(dict)
    for (code, day, banner), (quantity, amount) in sums.items():
        prices[code, day][banner] = float(amount) / float(quantity)
    want = {}
    for (code, day), own in prices.items():
        if len(own) > 1:
            low = min(own.values())
            for banner, price in own.items():
                want[code, day, banner] = (*sums[code, day, banner], pytest.approx(price), pytest.approx(price / low) if low else None)
    got = goods.compare_retailer_prices(spark, table_root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def grams(name):
    text = re.sub(r"\s", "", name.lower())
    return {text[i : i + 2] for i in range(len(text) - 1)}


def similarity(a, b):
    return len(grams(a) & grams(b)) / len(grams(a) | grams(b)) if grams(a) and grams(b) else 0


def test_best_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    make = lambda: "".join(rng.choices("abcd e　", k=rng.randint(0, 12)))
    names, others = [make() for _ in range(150)] + ["Tea", "x"], [make() for _ in range(200)] + ["common name"] * 50 + ["t ea", "TEA", ""]
    want = {}
    for a in set(names):
        best = max(similarity(a, b) for b in others)
        want |= {(a, b): pytest.approx(best) for b in others if best and abs(similarity(a, b) - best) < 1e-12}
    got = name_match.best_matches(*(spark.createDataFrame([(n,) for n in own], "name string") for own in (names, others))).collect()
    assert {(r["name"], r["other"]): r["score"] for r in got} == want and len(got) == len(want)


def test_suggested_product_codes(spark, table_root):
    names, bars = defaultdict(set), defaultdict(set)
    for banner, _, code, bar, name, _ in master_records(table_root):
        names[banner, code].add(name)
        bars[banner, code].add(bar)
    code_names, code_bars = defaultdict(set), defaultdict(set)
    for m in bf.read(table_root, "product_map"):
        if m["product_code"] is not None:
            code_names[m["product_code"]] |= names[m["banner_code"], m["gid"]]
            code_bars[m["product_code"]] |= bars[m["banner_code"], m["gid"]]
    want = {}
    for r in lines.unmapped_goods_report(spark, table_root).collect():
        good = r["banner"], r["good_code"]
        scores = {
            code: 1 if bars[good] & code_bars[code] else max((similarity(a, b) for a in names[good] for b in code_names[code]), default=0)
            for code in code_names
        }
        best = max(scores.values(), default=0)
        want |= {(*good, code): (pytest.approx(s), r["amount"]) for code, s in scores.items() if s and s > best - 1e-12}
    got = goods.suggest_product_codes(spark, table_root).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
