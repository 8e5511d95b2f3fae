"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tillwright.llm import resampling


def plain_buckets(text: str | None) -> tuple[int, Counter]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def test_checksums_of_joined_strings():
    rng = random.Random(2)
    for size in [*range(70), 127, 128, 1000, 70_000]:
        left, right = rng.randbytes(9), rng.randbytes(size)
        crcs = [np.array([zlib.crc32(x)], np.uint32) for x in (left, right)]
        assert resampling.joined_crc(*crcs, np.array([size]))[0] == zlib.crc32(left + right)


def test_draw_matches_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BATCH_BYTES", 3000)
    rng = random.Random(1)
    vocabulary = ["Über", "THE", "cat", "sat", "mat", "x1", "élan", "中文", "w" * 200, "it's", "a-b"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\0", "cat\0cat", "cat", "a b " * 5000, *texts[:20]]
    target = [" ".join(rng.choices(vocabulary[:4], k=40)) for _ in range(30)] + [None, ""]
    rows = [(n, t, n, 1.0, True) for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part int, score double, enough boolean").repartition(4)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    own = [plain_buckets(t) for t in texts]
    corpus, wanted = sum((c for _, c in own), Counter()), sum((plain_buckets(t)[1] for t in target), Counter())
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))
    want = {}
    for n, (_, buckets) in enumerate(own):
        weight = sum(k * gain(b) for b, k in buckets.items())
        h = int(hashlib.sha256(f"42:{n}".encode()).hexdigest()[:8], 16)
        want[n] = [buckets.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = [n for n, (words, _) in enumerate(own) if words >= 20]
    for rank, n in enumerate(sorted(able, key=lambda n: (-want[n][2], n))[: 5 * len(able) // 100]):
        want[n][3] = rank + 1
    got = resampling.resampled(documents, goal).collect()
    assert {r["doc_id"]: list(r)[1:] for r in got} == want and len(got) == len(texts)
    assert resampling.resampled(documents.limit(0), goal).count() == 0
    assert resampling.resampled(documents, goal.limit(0)).where("rank IS NOT NULL").count() == 5 * len(able) // 100
    missing = documents.selectExpr("CAST(NULL AS LONG) AS doc_id", "text")
    assert resampling.resampled(missing, goal).where("rank IS NOT NULL").count() == 5 * len(able) // 100
