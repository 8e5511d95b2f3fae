"""Reading drop folders of raw GBK files (written here, with made-up content)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tillwright.plans import feeds
from tillwright.sources.drop_folders import folder_source, read_drop_folder_lines, write_line_tables


def write_drop(root: str, banner: str, day: str, name: str, lines: list[bytes]) -> None:
    folder = os.path.join(root, banner, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as out:
        out.write(b"\n".join(lines) + b"\n")


@pytest.fixture(scope="module")
def drops():
    root = tempfile.mkdtemp(prefix="drops-")
    header = "\t".join(["流水号"] + [""] * 19).encode("gbk")
    item = "\t".join(["T1", "1", "2018-05-15 08:30:05:123", "001201", "", "", "000123", "", "", "3", "10.00", "9.50"]
                     + [""] * 8).encode("gbk")
    write_drop(root, "B1", "20180516", "实物流水 20180516.txt", [header, item + b"\r", b"", item.replace(b"T1", b"T\xff2")])
    write_drop(root, "B1", "20180517", "实物流水_20180517.txt", [item])
    write_drop(root, "B1", "20180516", "金额流水_20180516.txt", ["\t".join(["T1", "1", "", "现金"] + [""] * 9).encode("gbk")])
    write_drop(root, "B2", "20180516", "门店列表.txt", ["0012\t店".encode("gbk")])
    return root


def test_lines_keep_bytes_names_and_positions(spark, drops):
    rows = {
        (r["banner"], r["drop_day"], r["file_name"], r["line_no"]): bytes(r["line"])
        for r in read_drop_folder_lines(spark, drops).collect()
    }
    first = ("B1", "20180516", "实物流水 20180516.txt")
    assert [k[3] for k in sorted(rows) if k[:3] == first] == [1, 2, 3, 4]
    assert rows[(*first, 2)].endswith(b"\r")
    assert rows[(*first, 3)] == b""
    assert b"\xff" in rows[(*first, 4)]
    assert ("B2", "20180516", "门店列表.txt", 1) in rows


def test_missing_day_fails(spark, drops):
    with pytest.raises(Exception):
        read_drop_folder_lines(spark, drops, ["B1"], [dt.date(2018, 5, 16), dt.date(2018, 5, 18)]).count()


def test_line_tables_feed_the_cleaners(spark, drops):
    tables = tempfile.mkdtemp(prefix="tables-")
    write_line_tables(read_drop_folder_lines(spark, drops), tables)
    items = feeds.clean_sale_items(spark, tables).collect()
    assert sorted((r["drop_day"].isoformat(), r["line_no"]) for r in items) == [
        ("2018-05-16", 2), ("2018-05-16", 4), ("2018-05-17", 1)
    ]
    assert {r["flow_no"] for r in items} == {"T1", "T\ufffd2"}
    rejected = {r["line_no"]: r["reason"] for r in feeds.quarantine_sale_items(spark, tables).collect()}
    assert rejected == {1: "header"}
    assert feeds.clean_payments(spark, tables).count() == 1


def test_line_numbers_across_many_splits(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    write_drop(root, "B1", "20180516", "实物流水_big.txt", [f"line {i:04d}".encode() for i in range(1, 501)])
    write_drop(root, "B1", "20180516", "实物流水_small.txt", [b"only"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = read_drop_folder_lines(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    big = {r["line_no"]: bytes(r["line"]) for r in got if r["file_name"] == "实物流水_big.txt"}
    assert big == {i: f"line {i:04d}".encode() for i in range(1, 501)}
    assert [(r["line_no"], bytes(r["line"])) for r in got if r["file_name"] == "实物流水_small.txt"] == [(1, b"only")]


def test_round_trip_of_real_line_tables(spark, small_root):
    """Line tables written out as drop folders and read back give the same rows."""
    from collections import defaultdict

    import pyarrow.parquet as pq

    from tillwright.sources.line_tables import FEED_TABLES

    root = tempfile.mkdtemp(prefix="drops-")
    original = set()
    for table in FEED_TABLES.values():
        files = defaultdict(list)
        for r in pq.read_table(os.path.join(small_root, f"{table}.parquet")).to_pylist():
            files[(r["banner"], r["drop_day"], r["file_name"])].append((r["line_no"], r["line"]))
            original.add((r["banner"], r["drop_day"], r["file_name"], r["line_no"], r["line"]))
        for (banner, day, name), lines in files.items():
            lines.sort()
            assert [n for n, _ in lines] == list(range(1, len(lines) + 1))
            write_drop(root, banner, day, name, [line for _, line in lines])
    back = {
        (r["banner"], r["drop_day"], r["file_name"], r["line_no"], bytes(r["line"]))
        for r in read_drop_folder_lines(spark, root).collect()
    }
    assert back == original


def test_a_feed_reads_its_own_files_and_numbers_lines_without_moving_them(spark, drops):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = folder_source(spark, drops, "B1", [dt.date(2018, 5, 16), dt.date(2018, 5, 17)])("items")
        assert len(items.inputFiles()) == 2
        assert sorted((r["drop_day"], r["file_name"], r["line_no"]) for r in items.collect()) == [
            *[("20180516", "实物流水 20180516.txt", n) for n in (1, 2, 3, 4)], ("20180517", "实物流水_20180517.txt", 1)
        ]
        assert "SortMergeJoin" not in items._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
