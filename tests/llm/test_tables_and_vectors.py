"""Shards, mixes and vector searches, against plain versions, on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tillwright.llm import embeddings, mixing, sharding, top_products
from tillwright.llm.storage import shared_path

VECTORS = "vec_id long, embedding array<float>, label int, rep int, links int"


def vectors(spark, rows):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3) for i, v in rows], VECTORS)


def test_shards_fit_and_split_only_where_needed(spark):
    # Key 1 has more than half of all rows; one row is larger than a shard.
    sizes = spark.range(4000).selectExpr("if(id < 2500, 1, if(id = 2600, null, id)) AS key", "if(id = 3999, 9000, if(id = 3000, null, 10)) AS bytes", "id AS shard")
    rows = sharding.assign_shards(sizes, 3000).collect()
    found = Counter()
    for r in rows:
        found[r["shard"]] += r["bytes"]
    assert len(rows) == 4000 and all(found[r["shard"]] == r["shard_bytes"] for r in rows)
    assert [b for b in found.values() if b > 3000] == [9000]
    # Each split was due: the two halves together exceed the limit. No shard is part of another.
    for shard in found:
        assert sum(b for s, b in found.items() if s.startswith(shard[:-1])) > 3000
        assert not any(s != shard and s.startswith(shard) for s in found)
    assert {r["shard"] for r in sharding.assign_shards(sizes, 10**6).collect()} == {""}
    assert sharding.assign_shards(sizes.where("false")).count() == 0


def test_sharded_documents_may_have_a_column_shard(spark):
    rows = spark.range(300).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "id % 7 AS Shard")
    path = shared_path(spark, "shards")
    sharding.write_shards(rows, F.col("doc_id"), F.octet_length("text"), path, 200)
    got = sharding.read_shards(spark, path, rows.schema)
    assert got.columns == ["doc_id", "text", "Shard", "shard_"] and got.select("shard_").distinct().count() >= 15
    assert Counter(map(tuple, got.drop("shard_").collect())) == Counter(map(tuple, rows.collect()))


def test_written_shards_hold_every_row_once(spark):
    # Key 1 is too large for one shard; some keys are null.
    rows = spark.range(600).selectExpr("if(id < 300, 1, if(id < 320, null, id)) AS doc_id", "if(id = 599, null, repeat('x', int(id % 7))) AS text", "id AS n")
    path = shared_path(spark, "shards")
    sharding.write_shards(rows, F.col("doc_id"), F.octet_length("text"), path, 200)
    got = sharding.read_shards(spark, path, rows.schema)
    assert Counter(map(tuple, got.drop("shard").collect())) == Counter(map(tuple, rows.collect()))
    sizes = got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()
    assert len(sizes) > 9 and max(r["bytes"] or 0 for r in sizes) <= 200
    none = shared_path(spark, "shards")
    sharding.write_shards(rows.where("false"), F.col("doc_id"), F.octet_length("text"), none)
    assert sharding.read_shards(spark, none, rows.schema).count() == 0


def test_document_shards_are_read_from_written_files(spark, small_root, monkeypatch):
    written, write = [], sharding.write_shards
    monkeypatch.setattr(sharding, "write_shards", lambda *args: (write(*args), written.append(args[3])))
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    got = sharding.document_shards(spark, small_root)
    assert spark.read.parquet(*written).count() == documents.count()
    want = documents.selectExpr("doc_id", "coalesce(octet_length(text), 0)").collect()
    assert Counter((r["doc_id"], r["bytes"]) for r in got.collect()) == Counter(map(tuple, want))


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([(["x", "a"], 10), (["x", "b"], 1000), (["y", "a"], 1000), (["y", "b"], 1000)], "path array<string>, tokens long")
    weights = {("x",): 1.0, ("y",): 1.0, ("x", "a"): 1.0, ("x", "b"): 1.0, ("y", "a"): 3.0, ("y", "b"): 1.0}
    got = {tuple(r["path"]): r["budget"] for r in mixing.budgets(leaves, weights, 400, max_epochs=1).collect()}
    assert got == {("x", "a"): 10, ("x", "b"): 190, ("y", "a"): 150, ("y", "b"): 50}
    # Domain x cannot use its half, even with two epochs; y gets the rest.
    got = {tuple(r["path"]): r["budget"] for r in mixing.budgets(leaves.where("tokens < 100 OR path[0] = 'y'"), weights, 400, 2).collect()}
    assert got == {("x", "a"): 20, ("y", "a"): 285, ("y", "b"): 95}


def test_mix_takes_whole_epochs_and_a_prefix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 10)
    rows = [(n, "small" if n < 20 else "large" if n < 520 else None, 10 if n != 3 else None, "kept") for n in range(530)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, tokens long, epoch string")
    weights = {("small",): 300.0, ("large",): 2000.0, ("",): 50.0}
    run = lambda **more: mixing.mix(frame, F.array("source"), F.col("doc_id"), F.col("tokens"), weights, 2350, **more)
    got = run().selectExpr("row.*", "path[0] AS name", "epoch AS time").collect()
    used = Counter(r["name"] for r in got)
    assert used["large"] == 200 and used[""] == 5 and all(r["epoch"] == "kept" for r in got)
    small = Counter(r["doc_id"] for r in got if r["name"] == "small")
    assert set(small) == set(range(20)) and set(small.values()) == {1, 2}
    assert sum(10 * n for i, n in small.items() if i != 3) == 300
    assert {tuple(r) for r in run().select("row.doc_id", "epoch").collect()} == {(r["doc_id"], r["time"]) for r in got}
    assert {r[0] for r in run(seed=1).select("row.doc_id").collect()} != {r["doc_id"] for r in got}
    assert mixing.mix(frame.where("false"), F.array("source"), F.col("doc_id"), F.col("tokens"), weights).count() == 0


def test_only_texts_made_of_rows_are_tables(spark):
    prose = "A long sentence about nothing in particular. " * 20
    tables = ["a | b | c\n1 | 2 | 3", "Prices\n| x | 1 |\r\n|---|---|\r\n| y | 2 |\r\n", "a|b|c"]
    others = [f"Home | Shop\n{prose}", f"Home | Shop | Help\n{prose}\n{prose}", f"Home | Shop | Help {prose}", prose, "", None]
    rows = spark.createDataFrame(list(enumerate(tables + others)), "id long, text string").select("id", mixing.domain("text").alias("domain"))
    assert [r["domain"] for r in sorted(rows.collect())] == ["tables"] * len(tables) + ["prose"] * len(others)


def test_all_close_vectors_are_linked(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = [v for n, c in enumerate(centres) for v in c + rng.standard_normal((1 + 3 * (n % 5) + 150 * (n == 7), 16)) * 0.2]
    rows += [rows[0]] * 60 + [rows[1] * 1e-30, np.zeros(16), None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, rng.standard_normal(8), []]
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(vectors(spark, enumerate(rows, 5))).collect()}
    good = np.array([np.float32(v) for v in rows[:-7]], np.float64)
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    near = good @ good.T >= embeddings.MIN_COSINE
    label = np.arange(len(good))
    for _ in range(20):
        label = np.where(near, label[None], len(good)).min(axis=1)
    links = np.r_[near.sum(axis=1) - 1, [0] * 7]
    label = np.r_[label, len(good) + np.arange(7)]
    assert [got[n + 5]["component_id"] for n in range(len(rows))] == (label + 5).tolist()
    found = np.array([got[n + 5]["n_links"] for n in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() and (found[-7:] == 0).all()
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert embeddings.near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_links_count_for_both_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_VECTORS", 40)
    rng = np.random.default_rng(4)
    first = embeddings.unit_rows(rng.standard_normal((3000, 16)))
    aside = rng.standard_normal(first.shape)
    aside = embeddings.unit_rows(aside - (aside * first).sum(1, keepdims=True) * first)
    cosine = embeddings.MIN_COSINE + 1e-4
    pairs = np.concatenate([first, cosine * first + np.sqrt(1 - cosine**2) * aside])
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(vectors(spark, enumerate(pairs))).collect()}
    units = embeddings.unit_rows(pairs.astype(np.float32).astype(np.float64))
    alone = (units @ units.T >= embeddings.MIN_COSINE).sum(axis=1) == 2
    both = [n for n in range(3000) if alone[n] and alone[n + 3000]]
    links = [(got[n]["n_links"], got[n + 3000]["n_links"]) for n in both]
    assert len(both) > 2000 and set(links) <= {(0, 0), (1, 1)} and links.count((1, 1)) >= 0.99 * len(both)
    assert all(got[n + 3000]["component_id"] == (n if linked else n + 3000) for n, (linked, _) in zip(both, links, strict=True))


def test_top_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_VECTORS", 60)
    rng = np.random.default_rng(3)
    rows = [v * rng.choice([0.1, 1, 1, 5]) for v in rng.standard_normal((500, 12))]
    rows += [rows[50] * 1.001 + rng.standard_normal(12) * 1e-3 for _ in range(40)] + [np.zeros(12)] * 9 + [None, [float("nan")] * 12, [None] * 12]
    table = vectors(spark, enumerate(rows))
    got = {}
    for r in top_products.top_embeddings(table.union(table.limit(100))).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    whole = np.floor(256 * np.array([np.float32(v) for v in rows[:-3]], np.float64)).astype(np.int64)
    want = {}
    for q in range(0, len(whole), 50):
        order = sorted((-int(whole[q] @ v), n) for n, v in enumerate(whole) if n != q)[:5]
        want[q] = {rank: (n, -score) for rank, (score, n) in enumerate(order, 1)}
    assert got == want
    few = top_products.top_embeddings(vectors(spark, [(0, [1, 1]), (50, [2, 2]), (3, [1, 1, 1])])).collect()
    assert sorted((r["query_id"], r["vec_id"], r["score"]) for r in few) == [(0, 50, 4 * 256**2), (50, 0, 4 * 256**2)]
    assert top_products.top_embeddings(vectors(spark, [])).count() == 0


def test_own_vectors_take_no_place_among_the_best():
    ids, scores = np.array([50] * 4 + list(range(1, 9))), np.array([[99, 98, 97, 96, *range(20, 12, -1)]])
    assert top_products.best(np.array([50]), ids, scores, 5)[1].tolist() == [1, 2, 3, 4, 5]
