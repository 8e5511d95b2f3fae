"""Packing of documents into sequences, on rows made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillwright.llm import packing, word_encoder


def places_of_all(counts: np.ndarray, size: int):
    plan = packing.packing_plan(counts, size)
    lengths = np.repeat(np.arange(size + 1), counts)
    ranks = np.concatenate([np.arange(n) for n in counts])
    return lengths, plan.places(lengths, ranks)


@pytest.mark.parametrize("seed", range(12))
def test_plans_place_every_token_once_with_little_padding(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.choice([8, 64, 256]))
    counts = rng.integers(0, [2, 40, 5000][seed % 3], size + 1) * (rng.random(size + 1) < rng.choice([0.05, 0.5, 1]))
    counts[0] = 0
    lengths, (index, skip, length, sequence, offset) = places_of_all(counts, size)
    # Parts of a document follow each other and make it up.
    assert (np.bincount(index, length, len(lengths)) == lengths).all() if len(lengths) else not len(index)
    same = index[1:] == index[:-1]
    assert (skip[1:] == np.where(same, skip[:-1] + length[:-1], 0)).all() and (length > 0).all()
    # Parts fill each sequence from 0 on without gaps.
    order = np.lexsort((offset, sequence))
    sequence, offset, length = sequence[order], offset[order], length[order]
    same = sequence[1:] == sequence[:-1]
    assert (offset[1:] == np.where(same, offset[:-1] + length[:-1], 0)).all()
    totals = np.bincount(sequence, length).astype(int) if len(sequence) else np.zeros(0, int)
    assert (totals > 0).all() and (totals <= size).all()
    padding = sum(size - t for t in totals.tolist() if t & (t - 1))
    assert padding <= packing.EMPTY_SHARE * size * len(totals)


def test_column_generation_beats_greedy_patterns():
    counts = np.zeros(101, np.int64)
    counts[[60, 50, 40, 26, 24]] = 300, 200, 100, 400, 400
    greedy = sum(uses for _, uses in packing._greedy(counts, 100, whole=False))
    found = packing.cutting_patterns(counts, 100)
    held = np.zeros(101)
    for pattern, uses in found:
        assert sum(n * k for n, k in pattern.items()) <= 100
        for n, k in pattern.items():
            held[n] += k * uses
    assert np.allclose(held, counts)
    needed = sum(uses for _, uses in found)
    # 60 goes with 40 or 26, 50 with 50 or 26 and 24.
    assert needed < greedy and needed >= counts @ np.arange(101) / 100 - 1e-6


def test_packed_pieces_join_to_the_documents(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    spec, size = word_encoder.tokenizer_spec(folder), 64
    texts = [None, "", "a", "a", "one two three " * 200, *("word " * n for n in range(1, 140)), "x" * 5000]
    rows = [(n % 100, t, n, n) for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, length int, part int").repartition(5)
    pieces = packing.packed(documents, spec, size)
    found = pieces.collect()
    expert = Tokenizer.from_str(spec)
    want = sorted((n % 100, [*expert.encode(t or "", add_special_tokens=False).ids, 1]) for n, t in enumerate(texts))
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(pieces).collect()}
    assert max(map(len, whole.values())) <= size
    by_start = sorted(found, key=lambda r: r["start"])
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and (whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == ids).all()
    # Documents with an id of their own are made up of their pieces, in order.
    for doc_id in range(len(texts) - 100, 100):
        ids = b"".join(bytes(r["ids"]) for r in by_start if r["doc_id"] == doc_id)
        assert (doc_id, np.frombuffer(ids, "<u4").tolist()) in want
    assert sum(r["length"] for r in found) == sum(len(ids) for _, ids in want)
    assert packing.packed(documents.limit(0), spec, size).count() == 0
