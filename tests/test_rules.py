"""Edge cases of the cleaning, promotion and join rules, on lines built here.

All receipts, goods, shops and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tillwright.operators import items, payments, products, promotions
from tillwright.operators.enrich import build_final_rows
from tillwright.sources.decode import decode_lines

LINE_SCHEMA = "banner string, drop_day string, file_name string, line_no bigint, line binary"
ITEM_FILE = "实物流水_20180516_00.txt"


def item_fields(**changes) -> list[str]:
    f = [""] * 20
    f[0], f[2], f[3], f[6], f[9], f[10], f[11] = "T1", "2018-05-15 08:30:05:123", "001201", "000123", "3", "10.00", "9.50"
    for key, value in changes.items():
        f[int(key[1:])] = value
    return f


def line_table(spark, lines, file_name=ITEM_FILE, encoded=False):
    rows = [
        ("B1", "20180516", file_name, i + 1, bytearray(line if encoded else "\t".join(line).encode("gbk")))
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def judge(spark, fields_list):
    decoded = decode_lines(line_table(spark, fields_list), "items")
    accepted = {r["line_no"]: r for r in items.clean_sale_items(decoded).collect()}
    rejected = {r["line_no"]: r["reason"] for r in items.quarantine_sale_items(decoded).collect()}
    return accepted, rejected


def test_base_item_line(spark):
    accepted, rejected = judge(spark, [item_fields()])
    row = accepted[1]
    assert not rejected
    assert row["flow_no"] == "T1"
    assert row["retailer_shop_code"] == "0012"
    assert row["good_code"] == "123"
    assert row["trade_date_time"] == "2018-05-15 08:30:05"
    assert row["trade_date_timestamp"] == 1526344205000
    assert row["quantity"] == Decimal("3.000")
    assert row["price"] == Decimal("3.33")
    assert row["amount"] == Decimal("9.50")
    assert row["day"] == dt.date(2018, 5, 15)
    assert row["drop_day"] == dt.date(2018, 5, 16)
    assert row["card_code"] is None


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"f0": "流水号"}, "header"),
        ({"f0": "xNNN1"}, "void"),
        ({"f9": "-1"}, "negative"),
        ({"f11": "-0.50"}, "negative"),
        ({"f2": "2018-05-15 08:30:05"}, "short_time"),
        ({"f2": "2018-5-15 08:30:05:123"}, "bad_time"),
        ({"f2": "2018-02-30 08:30:05:123"}, "bad_time"),
        ({"f2": "2018-05-15 08:30:05,123"}, "bad_time"),
        ({"f3": "12"}, "shop"),
        ({"f9": "abc"}, "bad_number"),
        ({"f9": ""}, "bad_number"),
        ({"f11": "1e3"}, "bad_number"),
    ],
)
def test_item_rejections(spark, changes, reason):
    accepted, rejected = judge(spark, [item_fields(**changes)])
    assert not accepted
    assert rejected == {1: reason}


@pytest.mark.parametrize("arity", [12, 19, 21])
def test_item_arity(spark, arity):
    fields = (item_fields() + ["x"])[:arity] if arity <= 21 else item_fields()
    _, rejected = judge(spark, [fields])
    assert rejected == {1: "arity"}


def test_first_failing_rule_wins(spark):
    _, rejected = judge(spark, [item_fields(f0="流水号NNN", f9="-1")])
    assert rejected == {1: "header"}


@pytest.mark.parametrize(
    "gross, qty, price",
    [("0.25", "2", "0.12"), ("5.35", "2", "2.67"), ("0.05", "2", "0.03"), ("4.45", "2", "2.23"), ("-7.60", "3", "-2.53")],
)
def test_price_rounds_half_even_on_binary_value(spark, gross, qty, price):
    accepted, _ = judge(spark, [item_fields(f10=gross, f9=qty)])
    assert accepted[1]["price"] == Decimal(price)


@pytest.mark.parametrize("qty", ["0", "0.00"])
def test_zero_quantity_keeps_line_without_price(spark, qty):
    accepted, _ = judge(spark, [item_fields(f9=qty)])
    assert accepted[1]["price"] is None


def test_time_forms_and_codes(spark):
    accepted, _ = judge(
        spark,
        [
            item_fields(f2="2018/05/15 08:30:05:123"),
            item_fields(f2="2018-05-15 08:30:05.123"),
            item_fields(f2="2018-05-15 08:30:05:1"),
            item_fields(f6="0000"),
            item_fields(f0="T,1"),
            item_fields(f6="000123 "),
        ],
    )
    assert {accepted[i]["trade_date_time"] for i in (1, 2, 3)} == {"2018-05-15 08:30:05"}
    assert accepted[4]["good_code"] == ""
    assert accepted[5]["flow_no"] == "T,1"
    assert accepted[6]["good_code"] == "123 "


def test_blank_crlf_and_bad_bytes(spark):
    good = "\t".join(item_fields()).encode("gbk")
    lines = [b"", good + b"\r", b"\r", good.replace(b"T1", b"T\xff1")]
    decoded = decode_lines(line_table(spark, lines, encoded=True), "items")
    texts = {r["line_no"]: r["text"] for r in decoded.collect()}
    assert set(texts) == {2, 4}
    assert not texts[2].endswith("\r")
    assert "T�1" in texts[4]


def test_other_files_are_not_items(spark):
    decoded = decode_lines(line_table(spark, [item_fields()], file_name="门店列表.txt"), "items")
    assert decoded.count() == 0


def test_payment_rules(spark):
    f = ["T1", "1", "2018-05-15 08:30:05", "现金"] + [""] * 9
    lines = [f, f[:12], ["流水号"] + f[1:], ["xNNN"] + f[1:], [" T1 "] + f[1:]]
    decoded = decode_lines(line_table(spark, lines, file_name="金额流水_20180516.txt"), "payments")
    accepted = {r["line_no"]: r for r in payments.clean_payments(decoded).collect()}
    rejected = {r["line_no"]: r["reason"] for r in payments.quarantine_payments(decoded).collect()}
    assert set(accepted) == {1, 5}
    assert accepted[5]["flow_no_m"] == " T1 "
    assert accepted[1]["pay_type"] == "现金" and accepted[1]["is_useful"] == 1
    assert rejected == {2: "arity", 3: "header", 4: "void"}


def test_product_rules(spark):
    base = ["A", " 000123", "name", "0690000000123"] + [""] * 74
    lines = [base, base[:3] + ["  "] + base[4:], base + [""], ["ABC类别"] + base[1:], ["A", "0000", "n", " 9 "] + base[4:]]
    decoded = decode_lines(line_table(spark, lines, file_name="商品档案表_20180516.txt"), "products")
    accepted = {r["line_no"]: r for r in products.clean_products(decoded).collect()}
    rejected = {r["line_no"]: r["reason"] for r in products.quarantine_products(decoded).collect()}
    assert accepted[1]["dim_product_code"] == "123" and accepted[1]["bar_code"] == "0690000000123"
    assert accepted[5]["dim_product_code"] == "" and accepted[5]["bar_code"] == "9"
    assert rejected == {2: "no_barcode", 3: "arity", 4: "header"}


def tier_fields(**changes) -> list[str]:
    f = [""] * 28
    f[0], f[5], f[8] = "PR1", "0012", "000123"
    f[22], f[23], f[24], f[25] = "2018/05/01 00:00:00", "2018/05/31 00:00:00", "0800", "2359"
    for key, value in changes.items():
        f[int(key[1:])] = value
    return f


def promo_rows(spark, lines, file_name="等级优惠_20180516.txt", include_item_total=False):
    decoded = decode_lines(line_table(spark, lines, file_name=file_name), "promotions")
    accepted = {r["line_no"]: r for r in promotions.normalize_promotions(decoded, include_item_total).collect()}
    rejected = {r["line_no"]: r["reason"] for r in promotions.quarantine_promotions(decoded).collect()}
    return accepted, rejected


def test_tier_window(spark):
    accepted, rejected = promo_rows(spark, [tier_fields()])
    row = accepted[1]
    assert not rejected
    assert (row["promotion_start"], row["promotion_end"]) == (1525132800000, 1527782340000)
    assert row["promotion_good_id"] == "123" and row["promotion_shop_id"] == "0012"
    assert row["promotion_type"] == "等级促销优惠" and row["promotion_code"] is None
    assert row["promotion_banner"] == row["promotion_banner_code"] == "B1"


@pytest.mark.parametrize(
    "hhmm, minutes", [("", 0), ("0", 0), ("800", 480), ("0930", 570), ("2400", 1440), (" 800 ", 480)]
)
def test_promotion_times(spark, hhmm, minutes):
    accepted, _ = promo_rows(spark, [tier_fields(f24=hhmm)])
    midnight = 1525104000000
    assert accepted[1]["promotion_start"] == midnight + minutes * 60000


@pytest.mark.parametrize("hhmm", ["08:00", "2460", "0060", "12345"])
def test_bad_promotion_times(spark, hhmm):
    _, rejected = promo_rows(spark, [tier_fields(f24=hhmm)])
    assert rejected == {1: "window"}


def test_promotion_rejections(spark):
    _, rejected = promo_rows(
        spark,
        [tier_fields()[:4], ["促销单号"] + tier_fields()[1:], tier_fields()[:25], tier_fields(f22="2018/05/01")],
    )
    assert rejected == {1: "short", 2: "header", 3: "arity", 4: "date_length"}


def test_good_with_leading_space_keeps_zeros(spark):
    accepted, _ = promo_rows(spark, [tier_fields(f8=" 000123")])
    assert accepted[1]["promotion_good_id"] == "000123"


def combo_fields(**changes) -> list[str]:
    f = [""] * 27
    f[2], f[5], f[22], f[23], f[24], f[25] = "0012", "000123", "2018/05/01", "2018/05/31", "0800", "2359"
    for key, value in changes.items():
        f[int(key[1:])] = value
    return f


def test_combo_rules(spark):
    accepted, rejected = promo_rows(spark, [combo_fields(), combo_fields(f5="G001")], file_name="组合优惠活动.txt")
    assert set(accepted) == {1} and rejected == {2: "group_good"}


def price_fields(**changes) -> list[str]:
    f = [""] * 32
    f[3], f[6], f[10], f[11], f[12], f[13] = "000123", "0012", "2018/05/01 00:00:00", "2018/05/31 00:00:00", "0800", "2359"
    f[28], f[29] = "2018/05/02 00:00:00", "2018/05/30 00:00:00"
    for key, value in changes.items():
        f[int(key[1:])] = value
    return f


def test_price_fallback_dates(spark):
    accepted, rejected = promo_rows(
        spark, [price_fields(), price_fields(f11=""), price_fields(f11="", f28="2018/05/02")], file_name="进价促销单.txt"
    )
    assert accepted[1]["promotion_start"] == 1525132800000
    assert accepted[2]["promotion_start"] == 1525132800000 + 86400000
    assert rejected == {3: "date_length"}


def test_item_total_is_opt_in(spark):
    f = [""] * 20
    f[4], f[7], f[16], f[17], f[18], f[19] = "0012", "000123", "2018/05/01 00:00:00", "2018/05/31 00:00:00", "", ""
    without, _ = promo_rows(spark, [f], file_name="商品总额优惠.txt")
    with_it, _ = promo_rows(spark, [f], file_name="商品总额优惠.txt", include_item_total=True)
    assert not without and with_it[1]["promotion_type"] == "商品总额优惠"


def test_promotion_interval_join_is_closed(spark):
    promos = spark.createDataFrame(
        [("B1", "123", "0012", 1000, 2000, None, "等级促销优惠"), ("B1", "123", "0012", 1500, 2500, None, "组合优惠促销")],
        "banner string, promotion_good_id string, promotion_shop_id string, promotion_start bigint, "
        "promotion_end bigint, promotion_code string, promotion_type string",
    )
    staged = spark.createDataFrame(
        [(f"T{ts}", "B1", "0012", "123", ts) for ts in (999, 1000, 1700, 2000, 2001)],
        "flow_no string, banner string, retailer_shop_code string, good_code string, trade_date_timestamp bigint",
    )
    for c, v in [("bar_code", None), ("banner_code", "B1"), ("trade_date_time", ""), ("card_code", None),
                 ("quantity", None), ("price", None), ("amount", None), ("pay_type", None), ("day", None)]:
        staged = staged.selectExpr("*", f"CAST({'NULL' if v is None else repr(v)} AS string) AS {c}")
    empty_map = spark.createDataFrame([], "banner_code string, gid string, product_code string")
    empty_shops = spark.createDataFrame([], "banner_id string, banner_shop_code string, shop_code string")
    final = build_final_rows(staged, empty_map, empty_shops, promos, ("banner",)).collect()
    flags = {}
    for r in final:
        flags.setdefault(r["flow_no"], []).append(r["promotion"])
    assert flags == {"T999": [0], "T1000": [1], "T1700": [1, 1], "T2000": [1, 1], "T2001": [1]}
