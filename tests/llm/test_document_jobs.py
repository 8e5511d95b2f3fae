"""The jobs that read the documents table, and the pipeline, on whole small tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillwright.llm import byte_pairs, personal_data, secret_scan, simhash, token_files, word_encoder

from test_text_operators import plain_personal_data, plain_secrets


@pytest.fixture(scope="module")
def texts(spark, odd_root):
    rows = spark.read.parquet(f"{odd_root}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secret_counts_and_digests(spark, odd_root, texts):
    got = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, odd_root).collect()}
    assert got.keys() == texts.keys()
    for n, text in texts.items():
        want = plain_secrets(text)
        counts = Counter(s.split(":")[0] for s in want.split(",") if s)
        assert (got[n]["n_assign"], got[n]["n_access"], got[n]["n_hex"]) == (counts["assign"], counts["access"], counts["hex"])
        assert got[n]["base_sha256"] == sha256(want)
        assert set(want.split(",")) - {""} <= set(got[n]["spans"].split(","))


def test_personal_data_counts_and_digests(spark, odd_root, texts):
    got = {r["doc_id"]: r for r in personal_data.document_personal_data(spark, odd_root).collect()}
    assert got.keys() == texts.keys()
    for n, text in texts.items():
        want = plain_personal_data(text)
        counts = Counter(kind for kind, _, _ in want)
        assert [got[n][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [counts[kind] for kind in ("email", "ip", "card", "phone")]
        assert got[n]["base_sha256"] == sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in want))


def test_token_file_positions_and_checksums(spark, odd_root, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_encoder.TOKENIZER_FILE))
    want, start = {}, 0
    for n in sorted(texts):
        ids = [*tokenizer.encode(texts[n], add_special_tokens=False).ids, 1]
        want[n] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    rows = token_files.document_token_files(spark, odd_root).collect()
    assert {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows} == want and len(rows) == len(want)


def test_each_pipeline_stage_keeps_its_promise(spark, odd_root, monkeypatch):
    kept = {}
    stages = [
        (name, lambda spark, docs, folder, name=name, stage=stage: kept.setdefault(name, (docs, stage(spark, docs, folder)))[1])
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    final = corpus_pipeline.run(spark, odd_root).collect()
    before = {name: [r.asDict() for r in docs.collect()] for name, (docs, _) in kept.items()}
    documents, identified, distinct, masked, mixed = before.values()
    assert all(rows and rows[0].keys() == documents[0].keys() for rows in before.values())

    # Rows without text go, and nearly all others stay.
    with_text = {r["doc_id"] for r in documents if re.search(r"[^\W\d_]", r["text"] or "")}
    assert {r["doc_id"] for r in identified} <= with_text and len(identified) >= 0.9 * len(with_text)

    # One document of each group stays, and no group is lost.
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(kept["SimHash near-dedup"][0]).collect()}
    assert Counter(groups[r["doc_id"]] for r in distinct) == Counter(set(groups.values()))

    # No secret is left, and texts without one are as they were.
    original = {r["doc_id"]: r["text"] for r in distinct}
    assert {r["doc_id"] for r in masked} == original.keys() and not any(plain_secrets(r["text"]) for r in masked)
    assert all(r["text"] == original[r["doc_id"]] for r in masked if "[secret]" not in r["text"])

    # The mix takes documents as they are, and the last stage encodes each use.
    sources = {r["doc_id"]: r for r in masked}
    assert all(r == sources[r["doc_id"]] for r in mixed)
    encoder = byte_pairs.Encoder(byte_pairs.tokenizer_spec())
    assert Counter((r["doc_id"], encoder.decode(r["ids"])) for r in final) == Counter((r["doc_id"], r["text"]) for r in mixed)
