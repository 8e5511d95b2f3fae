"""Personal data in texts: fixed forms, and a semi-Markov model for their variants.

The fixed forms of e-mail addresses, IP addresses, payment cards and phone
numbers are always reported. A semi-Markov conditional random field (Sarawagi
and Cohen) then reads the places that hold digits or an @. It scores whole
candidate spans, so a feature can be a checksum or the lengths of all digit
groups, and picks the boundaries and kinds that are best together. Spans of its
own that touch no fixed form, such as phone numbers without a country code, are
added.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The model is fitted on so many texts that hold fixed forms, each kind in turn, and on some without any.
SAMPLE_TEXTS = 300
PLAIN_SAMPLE_TEXTS = 75
# Of longer texts, the sample has so many characters from the start.
LONGEST_SAMPLE_TEXT = 8192
PASSES = 5
# An entity found by the model has at most so many pieces (words, numbers and signs).
MAX_PIECES = 12
# Pieces of a long place whose candidates are scored, and held in memory, at once.
BLOCK_PIECES = 512
# Longer places hardly repeat, so their entities are not remembered.
LONGEST_KNOWN_PLACE = 128

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind after the first digit keeps a long number from being tried at each digit.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]?[0-9][0-9\x20().+/-]{4,}[0-9]")
_PIECES = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9]")


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """``(kind, start, end)`` of the fixed forms: leftmost, not overlapping within a kind, by kind and start."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def places(text: str) -> list[tuple[int, int]]:
    """Where the model looks: runs of digits with signs between them, and up to 64 characters either side of an @."""
    found = [m.span() for m in _NUMBERS.finditer(text)]
    at = text.find("@")
    while at >= 0:
        before, after = text[max(0, at - 64) : at].split(), text[at : at + 64].split()
        touching = before and not text[at - 1].isspace()
        start = at - len(before[-1]) if touching else at
        found.append((start, at + len(after[0])))
        at = text.find("@", at + len(after[0]))
    return found


def span_features(span: str) -> list[str]:
    """Features of a whole candidate span."""
    groups = re.findall("[0-9]+", span)
    number = "".join(groups)
    signs = "".join(sorted(set(re.sub("[A-Za-z0-9]", "", span))))
    words = bool(re.search("[A-Za-z]", span))
    out = ["any", f"signs {signs}", f"first {_sort(span[0])} last {_sort(span[-1])}", f"words {words} digits {min(len(number), 20)}"]
    if words:
        name, _, domain = span.partition("@")
        out.append(f"address {bool(_LOCAL.match(name))} {bool(_DOMAIN.fullmatch(domain))}")
    else:
        out.append(f"groups {'-'.join(str(len(g)) for g in groups[-3:])}")
        out.append(f"octets {len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)} {signs}")
        out.append(f"checksum {16 <= len(number) <= 19 and luhn(number)}")
    return out


def _sort(c: str) -> str:
    return "0" if c.isdigit() else "a" if c.isalpha() else c


def _sum(x: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    """log(sum(exp(x))) along an axis."""
    most = np.maximum(x.max(axis=axis, keepdims=True), -1e30)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


class SpanModel:
    """A semi-Markov conditional random field over the pieces of a place.

    Label 0 is text outside entities, always one piece long; label ``k`` is
    ``KINDS[k - 1]`` with up to :data:`MAX_PIECES` pieces.
    """

    def __init__(self) -> None:
        self.index: dict[str, int] = {}
        self.weights = np.zeros((1, len(KINDS) + 1))
        self.steps = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def _candidates(self, place: str, learn: bool = False) -> tuple[list[int], np.ndarray]:
        """Piece boundaries, and feature numbers by first piece, length and feature; 0 is no feature."""
        bounds = [0, *(m.end() for m in _PIECES.finditer(place))]
        ids = np.zeros((len(bounds) - 1, MAX_PIECES, 8), np.int64)
        for i in range(len(bounds) - 1):
            for j in range(i, min(i + MAX_PIECES, len(bounds) - 1)):
                for k, feature in enumerate(span_features(place[bounds[i] : bounds[j + 1]])):
                    if learn:
                        self.index.setdefault(feature, len(self.index) + 1)
                    ids[i, j - i, k] = self.index.get(feature, 0)
        return bounds, ids

    def _scores(self, ids: np.ndarray) -> np.ndarray:
        """Score of each candidate with each label, by first piece and length."""
        scores = self.weights[ids].sum(axis=2)
        scores[:, :, 0] = -np.inf
        scores[:, 0, 0] = 0
        for i in range(len(ids)):
            scores[i, len(ids) - i :] = -np.inf
        return scores

    def fit(self, examples: list[tuple[str, list[Span]]]) -> None:
        """Raise the conditional likelihood of the examples' spans, by gradient steps scaled for each weight."""
        ready = []
        for place, spans in examples:
            bounds, ids = self._candidates(place, learn=True)
            gold, at = [], 0
            starts = {bounds.index(a): (bounds.index(b), KINDS.index(k) + 1) for k, a, b in spans if a in bounds and b in bounds}
            while at < len(ids):
                end, label = starts.get(at, (at + 1, 0))
                if end - at > MAX_PIECES:
                    end, label = at + 1, 0
                gold.append((at, end, label))
                at = end
            ready.append((ids, gold))
        self.weights = np.zeros((len(self.index) + 1, len(KINDS) + 1))
        seen, seen_steps = np.full_like(self.weights, 1e-6), np.full_like(self.steps, 1e-6)
        for _ in range(PASSES):
            for ids, gold in ready:
                gradient, change = self._gradient(ids, gold)
                flat, n = np.unique(ids, return_inverse=True)
                by_feature = np.zeros((len(flat), gradient.shape[2]))
                np.add.at(by_feature, n.reshape(ids.shape), gradient[:, :, None])
                by_feature[flat == 0] = 0
                by_feature -= 1e-3 * self.weights[flat]
                seen[flat] += by_feature**2
                self.weights[flat] += 0.5 * by_feature / np.sqrt(seen[flat])
                seen_steps += change**2
                self.steps += 0.5 * change / np.sqrt(seen_steps)

    def _gradient(self, ids: np.ndarray, gold: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Given minus expected counts, of each candidate with each label and of each step between labels."""
        n, labels, scores = len(ids), self.steps.shape[0], self._scores(ids)
        before = np.full((n + 1, labels), -np.inf)
        before[0, 0] = 0
        entering = np.full((n, labels), -np.inf)
        for i in range(n):
            entering[i] = _sum(before[i][:, None] + self.steps, 0)
            for length in range(1, min(MAX_PIECES, n - i) + 1):
                before[i + length] = np.logaddexp(before[i + length], entering[i] + scores[i, length - 1])
        after, rest = np.zeros((n + 1, labels)), np.full_like(scores, -np.inf)
        for i in range(n - 1, -1, -1):
            longest = min(MAX_PIECES, n - i)
            rest[i, :longest] = scores[i, :longest] + after[i + 1 : i + 1 + longest]
            after[i] = _sum(self.steps + _sum(rest[i], 0)[None], 1)
        total = _sum(before[n], 0)
        counts = -np.exp(entering[:, None] + rest - total)
        change = -sum(np.exp(before[i][:, None] + self.steps + _sum(rest[i], 0)[None] - total) for i in range(n))
        last = 0
        for i, j, label in gold:
            counts[i, j - i - 1, label] += 1
            change[last, label] += 1
            last = label
        return counts, change

    def find(self, place: str) -> list[Span]:
        """The most likely entities of a place, boundaries and kinds chosen together."""
        bounds = [0, *(m.end() for m in _PIECES.finditer(place))]
        n = len(bounds) - 1
        best = np.full((n + 1, self.steps.shape[0]), -np.inf)
        best[0, 0] = 0
        back = np.zeros((*best.shape, 2), np.int64)
        for i in range(n):
            if i % BLOCK_PIECES == 0:
                block = place[bounds[i] : bounds[min(i + BLOCK_PIECES + MAX_PIECES - 1, n)]]
                scores = self._scores(self._candidates(block)[1])
            arriving = best[i][:, None] + self.steps
            source, reached = arriving.argmax(axis=0), arriving.max(axis=0)
            for length in range(1, min(MAX_PIECES, n - i) + 1):
                score = reached + scores[i % BLOCK_PIECES, length - 1]
                for label in np.flatnonzero(score > best[i + length]):
                    best[i + length, label], back[i + length, label] = score[label], (i, source[label])
        at, label, found = n, int(best[n].argmax()), []
        while at:
            i, source = back[at, label]
            if label:
                span = place[bounds[i] : bounds[at]]
                found.append((KINDS[label - 1], bounds[at] - len(span.lstrip()), bounds[i] + len(span.rstrip())))
            at, label = i, source
        return found[::-1]


def fit_model(texts: list[str]) -> SpanModel:
    """Fit on the fixed forms in ``texts`` and on variants of them.

    A phone number without its country code still is one, also next to others. Nothing is to be
    found in the first half of an entity, in a card number with another last
    digit, or in the words before an entity.
    """
    examples = []
    for text in texts:
        spans = fixed_forms(text)
        for start, end in places(text):
            place = text[start:end]
            inside = [(k, a - start, b - start) for k, a, b in spans if start <= a and b <= end]
            examples.append((place, inside))
        for kind, a, b in spans:
            entity = text[a:b]
            examples += [(entity[: (b - a) // 2], []), (text[max(0, a - 24) : a], [])]
            if kind == "phone" and (code := re.match(r"\+[0-9]{1,3}[\x20-]", entity)):
                short, n = entity[code.end() :], b - a - code.end()
                examples += [(short, [("phone", 0, n)]), (f"{short} {short}", [("phone", 0, n), ("phone", n + 1, 2 * n + 1)])]
            if kind == "card":
                examples.append((entity[:-1] + str((int(entity[-1]) + 5) % 10), []))
    model = SpanModel()
    model.fit([(place, spans) for place, spans in examples if place])
    return model


def sample_texts(documents: DataFrame) -> list[str]:
    """Distinct texts of ``documents(text)`` to fit the model on.

    Kinds take turns, each with its texts of the smallest hashes, until there
    are :data:`SAMPLE_TEXTS`; so a rare kind is not crowded out by others, nor
    by texts that only hold dates or prices.
    """

    @F.arrow_udf("array<string>")
    def held_kinds(texts: pa.Array) -> pa.Array:
        """Kinds of fixed forms in each text; an empty name for a text that has none, but places to look at."""
        found = [(text, {k for k, _, _ in fixed_forms(text)}) for text in texts.to_pylist()]
        return pa.array([sorted(kinds) or [""] * bool(places(text)) for text, kinds in found], pa.list_(pa.string()))

    texts = documents.where("text RLIKE '@|[0-9]'").select(F.substring("text", 1, LONGEST_SAMPLE_TEXT).alias("text")).withColumn("h", F.xxhash64("text"))
    held = texts.select("h", F.explode(held_kinds("text")).alias("kind")).distinct()
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("h"))
    ranked = held.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).orderBy("rank", "kind").collect()
    chosen = list(dict.fromkeys(r.h for r in ranked if r.kind))[:SAMPLE_TEXTS] + [r.h for r in ranked if not r.kind][:PLAIN_SAMPLE_TEXTS]
    return [r.text for r in sorted(texts.where(F.col("h").isin(chosen)).dropDuplicates(["h"]).collect(), key=lambda r: r.h)]


def finder(model: SpanModel) -> Callable[[str | None], tuple[list[Span], list[Span]]]:
    """A function from a text to its fixed forms and to the spans that the model adds."""
    known = lru_cache(maxsize=10_000)(model.find)
    find = lambda place: (known if len(place) <= LONGEST_KNOWN_PLACE else model.find)(place)

    def spans(text: str | None) -> tuple[list[Span], list[Span]]:
        fixed, added = fixed_forms(text or ""), []
        # Fixed spans that meet are joined, so the first that ends behind a place tells whether any overlaps it.
        starts, ends = [], []
        for a, b in sorted((a, b) for _, a, b in fixed):
            if ends and a <= ends[-1]:
                ends[-1] = max(b, ends[-1])
            else:
                starts.append(a)
                ends.append(b)
        for start, end in places(text or ""):
            around = bisect_right(ends, start)
            if around < len(ends) and starts[around] <= start and end <= ends[around]:
                continue
            for kind, a, b in find(text[start:end]):
                after = bisect_right(ends, start + a)
                if after == len(ends) or start + b <= starts[after]:
                    added.append((kind, start + a, start + b))
        return fixed, added

    return spans


def personal_data(text: Column | str, model: SpanModel) -> Column:
    """Array of ``(kind, start, end, fixed)`` of a text column, by kind and start; empty for a null text.

    Positions count characters from 0. ``fixed`` is false for spans that only the model found.
    """

    @F.arrow_udf("array<struct<kind: string, start: long, end: long, fixed: boolean>>")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = finder(model)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))
        for batch in texts:
            rows = []
            for text in batch:
                fixed, added = spans(text.as_py())
                all_spans = [(*s, True) for s in fixed] + [(*s, False) for s in set(added)]
                all_spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append([dict(zip(("kind", "start", "end", "fixed"), s, strict=True)) for s in all_spans])
            yield pa.array(rows, kind)

    return found(text)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.

    The counts and ``base_sha256``, the SHA-256 of the comma-joined
    ``kind:start:end``, cover the fixed forms; ``spans`` lists all spans likewise.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_model(sample_texts(documents))
    found = documents.select("doc_id", personal_data("text", model).alias("found"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"bigint(size(filter(found, s -> s.fixed AND s.kind = '{k}'))) AS n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(text(F.filter("found", lambda s: s.fixed)), 256).alias("base_sha256"), text(F.col("found")).alias("spans")
    )
