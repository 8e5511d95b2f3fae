"""Operators on texts, against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tillwright.llm import byte_pairs, language, personal_data, secret_scan, simhash, token_files, word_encoder
from tillwright.llm.components import connected_components
from tillwright.llm.storage import shared_path

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, spans int, blob int"


def words(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts, langs=None):
    """Documents with columns whose names the operators use themselves."""
    langs = langs or [None] * len(texts)
    rows = [(n, t, lang, "s", len(t or ""), "kept", 7, 8) for n, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(n, n + 1) for n in range(1000, 1060)] + [(5, 5)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {n: c for n, c in label.items() if any(n in e and e[0] != e[1] for e in edges)}
    assert len(got) == len({r["node"] for r in got})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(own[i : i + 3]) for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 400)
    near = [base.replace(w, "changed", 1) for w in base.split()[::40]]
    texts = [None, "", " \n", "One", "one", "ÀB c", base, base.upper(), *near, *[words(n, 30) for n in range(2, 60)], "x " * 20_000]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [int(got[n]["fingerprint"], 16) for n in range(len(texts))] == prints
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    assert [got[n]["component_id"] for n in range(len(texts))] == label
    kept = simhash.deduplicated(documents(spark, texts).union(documents(spark, texts)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label)) and kept.columns[-1] == "blob"
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark, monkeypatch):
    # Made-up fingerprints: the second is three bits from the first and from the third, which are six bits apart.
    prints = {"a": 0, "b": 0b111, "c": 0b111111, "d": 0xFF << 20, "e": 0xFF << 40}
    monkeypatch.setattr(simhash, "with_fingerprints", lambda rows, _: rows.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "CASE text " + " ".join(f"WHEN '{t}' THEN {p}L" for t, p in prints.items()) + " END AS fp"))
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c"), (7, "d"), (7, "e"), (7, "e")], "doc_id long, text string")
    got = sorted((r["fingerprint"][-2:], r["component_id"]) for r in simhash.near_duplicates(rows).collect())
    assert [c for _, c in got] == [1, 7, 7, 7, 1, 1]
    assert sorted(map(tuple, simhash.deduplicated(rows).collect())) == [(1, "a"), (7, "d"), (7, "e")]
    unnamed = rows.selectExpr("bigint(null) AS doc_id", "text")
    assert simhash.deduplicated(unnamed).count() == 3


@pytest.mark.parametrize("thresholds", [(0, 0, 0, 0), (1, 0, 0), (2, 0), (1, 1)])
def test_every_plan_finds_all_close_fingerprints(spark, thresholds, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    prints = rng.integers(-(2**63), 2**63 - 1, 60, dtype=np.int64)
    prints = np.unique([p ^ np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 64, k)) for p in prints for k in (0, 1, 2, 3, 3)])
    parts = [(group.tolist(), t) for group, t in zip(np.array_split(np.arange(64), len(thresholds)), thresholds, strict=True)]
    frame = spark.createDataFrame([(n, int(p)) for n, p in enumerate(prints)], "rep long, fp long")
    found = {r["node"]: r["component"] for r in connected_components(simhash.links(frame, 3, parts)).collect()}
    label = np.arange(len(prints))
    for _ in range(10):
        for n, p in enumerate(prints):
            near = np.bitwise_count((prints ^ p).view(np.uint64)) <= 3
            label[near] = label[near].min()
    assert [found.get(n, n) for n in range(len(prints))] == label.tolist()


def test_parts_of_a_plan_satisfy_the_pigeonhole_sum():
    for rows in (10**3, 10**7, 10**10):
        parts = simhash.plan_parts(np.full((64, 64), rows / 4) + np.eye(64) * rows / 4, rows, 3)
        ignored = 1 if sum(len(g) for g, _ in parts) < 64 else 0
        assert sum(t for _, t in parts) - ignored == 3 - (len(parts) + ignored) + 1
        assert len({b for g, _ in parts for b in g}) == sum(len(g) for g, _ in parts)


def test_language_of_held_out_texts(spark):
    lexicons = {lang: words(n, 60).split() for n, lang in enumerate(("aa", "bb", "cc"))}
    speak = lambda seed, lang, n: " ".join(random.Random(seed).choices(lexicons[lang], k=n))
    train = [(speak(n, lang, 60), lang) for lang in lexicons for n in range(20)]
    odd = [(None, "aa"), ("", "bb"), ("1234 !", "cc"), (words(1, 50), None)]
    texts, langs = zip(*train, *odd, strict=True)
    fitted = language.fit_dictionaries(documents(spark, list(texts), list(langs)))
    assert set(fitted) == set(lexicons)
    tests = [(speak(n + 100, lang, 15), lang) for lang in lexicons for n in range(10)]
    tests += [(None, "und"), ("", "und"), ("12 ½ _", "und"), (speak(7, "bb", 60_000), "bb")]
    frame = documents(spark, [t for t, _ in tests])
    got = {r["doc_id"]: r["found"] for r in frame.select("doc_id", language.language("text", fitted).alias("found")).collect()}
    assert [got[n]["lang"] for n in range(len(tests))] == [lang for _, lang in tests]
    assert all(0 <= f["margin"] <= 1 for f in got.values())
    assert language.fit_dictionaries(documents(spark, [])) == {}
    assert language.identified(documents(spark, list(texts), list(langs))).columns == frame.columns


def test_language_with_long_texts_only_is_learned(spark):
    texts = ["short text of one language", "1 " * 9000 + words(1, 3000), None]
    fitted = language.fit_dictionaries(documents(spark, texts, ["aa", "bb", "bb"]))
    assert set(fitted) == {"aa", "bb"} and 8000 < len(fitted["bb"]) <= language.LONGEST_SAMPLE_TEXT
    assert language.classifier(fitted)(words(1, 40))[0] == "bb"


# Made-up credentials of the right forms.
SECRETS = [
    'Password: "abc/def+123" and token=short secret=token: hidden1', "AKIA" + "A1B2C3D4E5F6G7H8" + " AKIAAKIA", "x" + "0123456789abcdef" * 2,
    'é𝄞 token = "' + "ab12" * 10 + '"', "api_key=" + "k" * 6 + "\n-----BEGIN RSA PRIVATE KEY-----", None, "", "plain", "plain", "a" * 50_000,
]


def plain_secrets(text: str) -> str:
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_secrets_are_scanned_once_and_found_everywhere(spark, monkeypatch):
    ledger, scanned, scan = shared_path(spark, "ledger"), [], secret_scan._scan
    monkeypatch.setattr(secret_scan, "_scan", lambda texts, rules: (scanned.append(texts.select("blob").distinct().count()), scan(texts, rules))[1])
    versions = documents(spark, SECRETS).selectExpr("doc_id AS path", "text", "row", "blob")
    base = lambda r: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["kind"] in secret_scan.BASE_KINDS)
    for more in (0, 1):
        both = versions.union(versions.selectExpr("path + 100", "concat(text, if(path = 7, ' changed', ''))", "row", "blob")) if more else versions
        got = {r["path"]: r for r in secret_scan.scan_versions(both, ledger).collect()}
        assert all(base(got[n]) == plain_secrets(t or "") == base(got.get(n + 100, got[n])) for n, t in enumerate(SECRETS))
    assert scanned == [len({t or "" for t in SECRETS}), 1]
    assert [s["kind"] for s in got[4]["spans"]] == ["assign", "private_key"]
    newer = tuple(secret_scan.Rule(r.kind, 2, r.pattern, r.literal, r.group, r.least) if r.kind == "hex" else r for r in secret_scan.RULES)
    secret_scan.scan_versions(both, ledger, newer).collect()
    assert scanned[2] == len({t or "" for t in SECRETS}) + 1
    assert secret_scan.scan_versions(versions.where("false"), ledger).count() == 0


def test_masks_cover_secrets_only(spark):
    frame = documents(spark, SECRETS)
    got = {r["doc_id"]: r for r in secret_scan.masked(frame).collect()}
    assert got[7]["text"] == "plain" and got[5]["text"] is None and got[0]["row"] == "kept" and len(got) == len(SECRETS)
    assert got[3]["text"] == 'é𝄞 [secret]"' and got[3]["n_chars"] == len(got[3]["text"])


def test_masks_cover_private_keys_whole(spark):
    # Made-up keys: random base64 in the form of key files.
    rng = random.Random(6)
    run = lambda n: "".join(rng.choices("ABCDEFGHabcdefgh0123456789+/", k=n))
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = [*(run(64) for _ in range(12)), run(22) + "=="]
    long = "\n".join(run(64) for _ in range(2000))
    fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n"
    cases = {
        "\n".join(["see", begin, *lines, end, "for access"]): "see\n[secret]\nfor access",
        " ".join(["see", begin, *lines, end, "for access"]): "see [secret] for access",
        "key: '" + "\\n".join([begin, *lines, end]) + "' ok": "key: '[secret]' ok",
        "\n".join([begin, fields, *lines, end, begin, *lines, end]): "[secret]\n[secret]",
        "\n".join([begin, fields, *lines]): "[secret]",
        "\n".join([begin, *lines, "", "-- Then more text"]): "[secret]\n\n-- Then more text",
        "\n".join([begin, lines[0][:9]]): "[secret]",
        "\n".join([begin, long, end, "after"]): "[secret]\nafter",
        f"Files start with {begin} and then hold the key.": "Files start with [secret] and then hold the key.",
        begin + " a-b" * 50_000: "[secret]" + " a-b" * 50_000,
    }
    got = {r["doc_id"]: r["text"] for r in secret_scan.masked(documents(spark, list(cases))).collect()}
    assert [got[n] for n in range(len(cases))] == list(cases.values())


# Made-up personal data.
PRIVATE = [
    "to a.b@mail.example.org, 10.0.0.255 or 10.0.0.256", "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 555-0100 or +123",
    "x@y@z.w.v@é.com a@b.c_d@e.f", "1.2.3.4.5.6.7.8", None, "", "9" * 50_000, "a" * 50_000 + "@",
]


def plain_personal_data(text: str) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    find = lambda kind, pattern, check: [(kind, *m.span()) for m in re.finditer(pattern, text) if check(m)]
    return [
        *find("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        *find("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        *find("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and personal_data.luhn(digits(m))),
        *find("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]


def test_personal_data_keeps_fixed_forms_and_adds_variants(spark):
    rng = random.Random(2)
    for _ in range(20_000):
        text = "".join(rng.choices("a@.1 +-(2_%58b0", k=rng.randint(0, 40)))
        assert personal_data.fixed_forms(text) == plain_personal_data(text)
    phone = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    train = [f"{words(n, 5)} {phone()} {words(n, 3)} m{n}@mail.example.org, {n}.7.8.{n} end" for n in range(60)]
    model = personal_data.fit_model(train)
    texts = [*PRIVATE, "call (555) 555-0177 today", "on 2030-01-02 we paid 1,250.00", words(3, 50)]
    got = {r["doc_id"]: r["found"] for r in documents(spark, texts).select("doc_id", personal_data.personal_data("text", model).alias("found")).collect()}
    for n, text in enumerate(texts):
        fixed = [(s["kind"], s["start"], s["end"]) for s in got[n] if s["fixed"]]
        assert fixed == (plain_personal_data(text or "") if len(text or "") < 1000 else [])
    added = [(s["kind"], texts[n][s["start"] : s["end"]]) for n in range(len(PRIVATE), len(texts)) for s in got[n]]
    assert added == [("phone", "(555) 555-0177")]
    assert personal_data.fit_model([]).find("12345 67890") == []


def test_personal_data_in_rows_of_numbers(monkeypatch):
    monkeypatch.setattr(personal_data, "BLOCK_PIECES", 50)
    # Made-up phone numbers.
    rng = random.Random(2)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    model = personal_data.fit_model([f"{words(n, 5)} +1 {phone()} {words(n, 3)}" for n in range(60)])
    row = [phone() for _ in range(60)]
    text = " ".join(row)
    assert [text[a:b] for _, a, b in personal_data.finder(model)(text)[1]] == row


def test_model_sample_has_distinct_texts_of_every_kind(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "SAMPLE_TEXTS", 12)
    monkeypatch.setattr(personal_data, "PLAIN_SAMPLE_TEXTS", 4)
    # Made-up personal data, rare among dates and prices and next to a text with very many copies.
    phones, mails = [f"call +1 (555) 555-01{n}" for n in range(10, 14)], [f"to m{n}@mail.example.org" for n in range(30)]
    texts = [*phones, *mails, *["card 4111 1111 1111 1111"] * 500, *(f"on 2030-01-02 we paid {n},250.00" for n in range(800)), None, "no digit"]
    sample = personal_data.sample_texts(documents(spark, texts))
    assert len(sample) == len(set(sample)) == 16 and set(phones) < set(sample)
    assert [sum(x in t for t in sample) for x in ("@", "card", "paid")] == [7, 1, 4]
    assert personal_data.sample_texts(documents(spark, [])) == []
    assert personal_data.sample_texts(documents(spark, ["x" * 9000 + " 12", "call +1 (555) 555-0100 " + "x" * 9000]))[0].startswith("call")


ODD_TEXTS = [None, "", " ", "  a\n\n b ", "It's 1234 o'clock!!", "é𝄞ﬁ̀ Σ ς", "<|endoftext|>x <|endoftext|>", "ab" * 4000, "Same", "Same", "日本語 " * 200]


def tokenizer(name: str):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return Tokenizer.from_file(path), file.read()


def test_byte_pairs_match_the_tokenizer(spark):
    expert, spec = tokenizer(byte_pairs.TOKENIZER_FILE)
    rng = random.Random(4)
    random_texts = ["".join(rng.choices("aehinorst THE'.,1 \n\té 𝄞", k=rng.randint(1, 60))) for _ in range(3000)]
    assert byte_pairs.Encoder(spec).encode(random_texts) == [e.ids for e in expert.encode_batch(random_texts, add_special_tokens=False)]
    got = {r["doc_id"]: r for r in byte_pairs.encoded_documents(documents(spark, ODD_TEXTS)).collect()}
    for n, text in enumerate(ODD_TEXTS):
        ids = expert.encode(text or "", add_special_tokens=False).ids
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        want = (len(ids), digest(",".join(map(str, ids))), digest(expert.decode(ids, skip_special_tokens=False)))
        assert (got[n]["n_tokens"], got[n]["ids_sha256"], got[n]["decoded_sha256"]) == want
    ids = documents(spark, ODD_TEXTS).select("text", byte_pairs.encode("text", spec).alias("ids"))
    assert all(r["text"] == (r["back"] or None) or r["text"] == r["back"] for r in ids.select("text", byte_pairs.decode("ids", spec).alias("back")).collect())
    assert byte_pairs.Encoder(spec).decode([0xFF, 200]) == expert.decode([0xFF, 200])
    assert byte_pairs.tokenized(documents(spark, [])).count() == 0


def test_words_are_packed_and_unpacked():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for bits in (0, 1, 15, 40, 59, 60, 64):
            ids = rng.integers(0, 2**64 - 1, n, dtype=np.uint64) >> np.uint64(64 - bits) if bits else np.zeros(n, np.uint64)
            ids[rng.random(n) < 0.3] = 0
            packed, blocks, exceptions = token_files.pack(ids)
            assert (token_files.unpack(packed, exceptions) == ids).all()
            if n > 2048:
                assert (token_files.unpack(packed[blocks[1] : blocks[2]], exceptions) == ids[1024:2048]).all()


def test_token_files_give_back_all_ids_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "RECORD_IDS", 50)
    expert, spec = tokenizer(word_encoder.TOKENIZER_FILE)
    path = shared_path(spark, "token-files")
    token_files.write_token_files(documents(spark, ODD_TEXTS).repartition(5), spec, path)
    got = sorted(token_files.read_token_files(spark, path).collect())
    want, start = [], 0
    for n, text in enumerate(ODD_TEXTS):
        ids = [*expert.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((n, start, ids))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    assert [tuple(r) for r in sorted(token_files.token_file_digests(spark, path).collect())] == [(n, s, len(i), crc(i)) for n, s, i in want]


def test_word_encoder_equals_the_library(monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_WORDS", 50)
    expert, spec = tokenizer(word_encoder.TOKENIZER_FILE)
    encoder, rng = word_encoder.WordEncoder(spec), random.Random(3)
    latin = [chr(c) for c in range(1, 256)] + list("'sdmtrelv \n") * 10
    wide = latin + [chr(c) for c in range(256, 600)] + ["<|endoftext|>", "Σ", "İ", "\u0301", "\u2003", "œ", "中", "\U0001f600"] * 20
    for letters in (latin, wide):
        texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]
        assert [own.tolist() for own in encoder.encode(texts)] == [expert.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_plain_texts_are_looked_up_once_for_many_texts():
    expert, spec = tokenizer(word_encoder.TOKENIZER_FILE)
    encoder, rng, looked_up = word_encoder.WordEncoder(spec), random.Random(8), []

    class Counted(word_encoder.Recent):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder.known = Counted(1000)
    texts = ["".join(rng.choices("'''sdmtrevl  \n\r\tAÉß÷²½µ7.,!", k=rng.randint(0, 60))) for _ in range(3000)] + ["the cat's hat " * 50] * 20
    assert [own.tolist() for own in encoder.encode(texts)] == [expert.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(looked_up) == len(set(looked_up))


def test_new_and_known_words_take_one_look_up_each():
    expert, spec = tokenizer(word_encoder.TOKENIZER_FILE)
    encoder, looked_up = word_encoder.WordEncoder(spec), []

    class Counted(word_encoder.Recent):
        def __contains__(self, word):
            looked_up.append(word)
            return super().__contains__(word)

        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder.known = Counted(3)
    for texts in (["the cat's hat", "", "The hat"], ["a hat, été", "the dog"], ["one cat"], [" ", ""]):
        assert [own.tolist() for own in encoder.encode(texts)] == [expert.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(looked_up) == len(set(looked_up))
        looked_up.clear()


def test_documents_are_encoded_together_up_to_a_size_of_text(monkeypatch):
    monkeypatch.setattr(word_encoder, "TEXT_BYTES", 100)
    expert, spec = tokenizer(word_encoder.TOKENIZER_FILE)
    texts = [None, "x" * 60, "été " * 30, "", "a b", "y" * 350, None, *["to be"] * 50]
    batches = [pa.RecordBatch.from_pydict({"doc_id": pa.array(range(len(t)), pa.int64()), "text": pa.array(t, pa.string())}) for t in (texts, [], [None])]
    parts = list(word_encoder.encoded(iter(batches), spec))
    got = [(n, ids.tolist()) for doc_ids, found in parts for n, ids in zip(doc_ids, found, strict=True)]
    assert got == [(n, expert.encode(t or "", add_special_tokens=False).ids) for own in (texts, [None]) for n, t in enumerate(own)]
    sizes = [sum(len((texts[n] or "").encode()) for n in doc_ids[1:]) for doc_ids, _ in parts]
    assert max(sizes) <= 100 and len(parts) < 12


def test_identified_documents_keep_columns_of_any_name(spark):
    texts = [("the cat sat on the mat and looked at the bird", "en"), ("le chat dort sur le tapis avec une souris", "fr"), (None, None)]
    rows = spark.createDataFrame([(i, t, lang, i, i) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, found int, __found int")
    kept = language.identified(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, rows.where("text IS NOT NULL").collect()))
