"""Byte-pair encoding by walking a trie of words, and decoding.

For a byte-pair vocabulary, the last token of a text's encoding depends only on
the last tokens of its prefixes: a token ends the text if it and the last token
before it would also be encoded as these two (van Antwerpen and Neubeck, "So
many tokens, so little time"). New words are put into a trie, and a depth-first
walk finds the last token of each prefix once for all words that share it.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.recent import Recent

TOKENIZER_FILE = "byte_bpe_50k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Encoded words that a Python worker remembers (see `Recent`), and texts that it encodes at once.
REMEMBERED_WORDS = 200_000
TEXTS_AT_ONCE = 512
# Pairs of neighbouring tokens that it remembers.
REMEMBERED_PAIRS = 400_000

_BYTES = [bytes([b]) for b in range(256)]


def byte_letters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in vocabulary files."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary read from the JSON of a tokenizer file.

    Each token but the single bytes must come from one merge, and the file must
    use the usual splitting into words, without normalising the text.
    """

    def __init__(self, spec: str) -> None:
        data = json.loads(spec)
        to_byte, model = byte_letters(), data["model"]
        raw = lambda token: bytes(to_byte[c] for c in token)
        self.id_of = {raw(token): i for token, i in model["vocab"].items()}
        self.bytes_of = {i: token for token, i in self.id_of.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        # Rank of each merge, and the two tokens that each merged token was made of; a single byte has rank -1.
        self.rank, self.halves = {}, {}
        self.made = dict.fromkeys(self.bytes_of, -1)
        for n, merge in enumerate(model["merges"]):
            left, right = (self.id_of[raw(x)] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            token = self.id_of[self.bytes_of[left] + self.bytes_of[right]]
            self.rank[left, right] = n
            if token in self.halves:
                raise ValueError("two merges make the same token")
            self.halves[token], self.made[token] = (left, right), n
        self._apart: dict[tuple[int, int], bool] = {}
        self.longest = max(map(len, self.id_of))
        # All beginnings of tokens, with the token's id if encoding its bytes gives it back, else -1.
        self.beginnings = {token[:n]: -1 for token in self.id_of for n in range(1, len(token))}
        for token, i in self.id_of.items():
            whole = i not in self.halves or self.stay_apart(*self.halves[i], self.made[i])
            self.beginnings[token] = i if whole else -1

    def stay_apart(self, left: int, right: int, limit: int | None = None) -> bool:
        """Whether two neighbouring tokens are encoded as just these two.

        Undoes their merges, latest first, and looks for an earlier merge across
        the border. With ``limit``, only merges before that rank count.
        """
        if limit is None and (known := self._apart.get((left, right))) is not None:
            return known
        a, b, before, made, rank = left, right, len(self.rank) if limit is None else limit, self.made, self.rank
        result = True
        while True:
            # A merge across the border wins over the ones undone so far. At equal rank the left place goes first.
            if rank.get((a, b), before) < before:
                result = False
                break
            if made[a] < 0 and made[b] < 0:
                break
            if made[a] > made[b]:
                before = made[a]
                a = self.halves[a][1]
            else:
                before = made[b] + 1
                b = self.halves[b][0]
        if limit is None:
            if len(self._apart) > REMEMBERED_PAIRS:
                self._apart.clear()
            self._apart[left, right] = result
        return result

    def encode_words(self, words: list[bytes]) -> dict[bytes, tuple[int, ...]]:
        """Token ids of each distinct word."""
        root: dict = {}
        for word in words:
            node = root
            for byte in word:
                node = node.setdefault(byte, {})
            node[-1] = word
        found, beginnings, longest, apart = {}, self.beginnings, self.longest, self._apart
        # Of each prefix of the current path: its last token, that token's start, and where the
        # earliest token starts that may still go on.
        tokens, starts, earliest = [-1], [0], [0]
        # `tail` is the end of the current path, as long as any token.
        todo = [(0, b"", root)]
        while todo:
            depth, tail, node = todo.pop()
            if depth:
                skipped = depth - len(tail)
                del tokens[depth:], starts[depth:], earliest[depth:]
                start = max(earliest[-1], skipped)
                while (token := beginnings.get(tail[start - skipped :])) is None:
                    start += 1
                earliest.append(start)
                while token is None or token < 0 or (
                    start and not (apart.get((tokens[start], token)) or self.stay_apart(tokens[start], token))
                ):
                    start += 1
                    token = beginnings.get(tail[start - skipped :])
                tokens.append(token)
                starts.append(start)
            for key, child in node.items():
                if key >= 0:
                    todo.append((depth + 1, (tail + _BYTES[key])[-longest:], child))
                    continue
                ids, at = [], depth
                while at:
                    ids.append(tokens[at])
                    at = starts[at]
                found[child] = tuple(ids[::-1])
        return found


class Encoder:
    """Encodes texts with a vocabulary and remembers the words it has seen."""

    def __init__(self, spec: str) -> None:
        self.vocabulary = Vocabulary(spec)
        special = self.vocabulary.special
        self.words = Recent(REMEMBERED_WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

    def _split(self, text: str) -> list[str]:
        if not any(s in text for s in self.vocabulary.special):
            return WORDS.findall(text)
        parts = self.special.split(text)
        return list(chain.from_iterable([p] if n % 2 else WORDS.findall(p) for n, p in enumerate(parts)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text. A special token's own string stands for that token."""
        split = [self._split(t) for t in texts]
        new, special = self.words.missing(chain.from_iterable(split)), self.vocabulary.special
        encoded = {w: w.encode() for w in new if w not in special}
        self.words.update((w, (special[w],)) for w in new if w in special)
        gc.disable()  # Tries are large and free of cycles; looking through them takes as long as the walk.
        try:
            found = self.vocabulary.encode_words(list(encoded.values()))
        finally:
            gc.enable()
        self.words.update((w, found[b]) for w, b in encoded.items())
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_ENCODERS: dict[str, Encoder] = {}


def _encoder(spec: str) -> Encoder:
    """One encoder for each vocabulary in a Python worker, kept from task to task."""
    if spec not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[spec] = Encoder(spec)
    return _ENCODERS[spec]


def encode(text: Column | str, spec: str) -> Column:
    """Token ids (``array<int>``) of a text column; a null text counts as empty. ``spec`` is the tokenizer file's JSON."""

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(spec)
        for batch in texts:
            yield _id_lists(encoder, batch)[0]

    return encoded(text)


def encode_and_decode(text: Column | str, spec: str) -> Column:
    """Struct of the token ids of a text column and the text that these decode to, made by one Python worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(spec)
        for batch in texts:
            ids, ends = _id_lists(encoder, batch)
            flat = ids.values.to_numpy()
            decoded = [encoder.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return both(text)


def _id_lists(encoder: Encoder, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
    """Token ids of each text, and where each text's ids end in the flat values."""
    ids, lengths = [np.empty(0, np.int32)], [0]
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        found = encoder.encode([t or "" for t in texts.slice(start, TEXTS_AT_ONCE).to_pylist()])
        ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        lengths += map(len, found)
    ends = np.cumsum(lengths)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))), ends


def decode(ids: Column | str, spec: str) -> Column:
    """Text of a column of token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(spec)
        for batch in batches:
            yield pa.array([encoder.decode(row.as_py() or []) for row in batch], pa.string())

    return decoded(ids)


def tokenizer_spec(folder: str | None = None) -> str:
    """The JSON of the byte-level tokenizer in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encoded_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``documents(doc_id, text)`` and decode the ids again: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    The digests are SHA-256 of the decimal ids, comma-joined, and of the
    decoded text. There is one row for each input row; other columns are ignored.
    """
    spec = tokenizer_spec(tokenizer_dir)
    return documents.select("doc_id", encode_and_decode("text", spec).alias("found")).select("doc_id", "found.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Training input: ``(doc_id, lang, source, n_tokens, ids)`` for each document."""
    ids = documents.select("doc_id", "lang", "source", encode("text", tokenizer_spec(tokenizer_dir)).alias("ids"))
    return ids.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of the ``documents`` table in ``sf_dir``, with the tokenizer in ``TOKENIZER_DIR``."""
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
