"""Documents packed into training sequences of a fixed number of tokens.

How documents of given lengths best share sequences is a cutting-stock problem.
Its linear program over patterns (how many documents of each length share a
sequence) is solved by column generation (Gilmore and Gomory): a knapsack over
the current prices of the lengths finds the pattern to add. It needs only the
number of documents of each length, whatever the size of the corpus. Documents
ranked within their length then find their places in the rounded patterns by
themselves. Only those longer than a sequence, and the few that fit no full
pattern, are cut.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.storage import shared_path, stored
from tillwright.llm.word_encoder import encoded, tokenizer_spec

SEQUENCE_TOKENS = 2048
END_ID = 1
# A pattern may leave this share of a sequence empty. Documents of emptier ones are joined end to end and cut.
EMPTY_SHARE = 1 / 256
# Column generation stops when no more than this share of the sequences could still be saved, or after so many patterns.
TOLERANCE, MAX_COLUMNS = 0.0005, 300

PIECES = "part int, doc_id long, start long, doc_tokens long, length int, rank long, ids binary"
PLACES = "array<struct<skip: int, length: int, sequence_id: long, offset: int>>"


def _greedy(counts: np.ndarray, size: int, whole: bool) -> list[tuple[dict[int, int], float]]:
    """Patterns, longest documents first, and how often each is used, until no document is left.

    With ``whole``, patterns are used a whole number of times. Otherwise each
    uses up one length, so there are as many patterns as lengths.
    """
    left = {int(n): (int if whole else float)(counts[n]) for n in np.flatnonzero(counts)}
    lengths, patterns = sorted(left), []
    while lengths:
        room, pattern, at = size, {}, len(lengths)
        while at := bisect_right(lengths, room, 0, at):
            at -= 1
            n = lengths[at]
            pattern[n] = min(room // n, left[n]) if whole else room // n
            room -= n * pattern[n]
        times = {n: left[n] // k if whole else left[n] / k for n, k in pattern.items()}
        first = min(times, key=times.__getitem__)
        for n, k in pattern.items():
            left[n] -= k * times[first]
        if not whole:
            left[first] = 0
        lengths = [n for n in lengths if n not in pattern or (left[n] > 0 if whole else n != first)]
        patterns.append((pattern, times[first]))
    return patterns


def _best_pattern(prices: np.ndarray, size: int) -> tuple[float, dict[int, int]]:
    """The pattern of the highest total price, by dynamic programming. ``prices`` has a place for each length from 0."""
    best, choice = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        totals = prices[1 : room + 1] + best[room - 1 :: -1]
        n = int(totals.argmax())
        if totals[n] > 0:
            best[room], choice[room] = totals[n], n + 1
    pattern: dict[int, int] = {}
    room = size
    while n := int(choice[room]):
        pattern[n] = pattern.get(n, 0) + 1
        room -= n
    return float(best[size]), pattern


def cutting_patterns(counts: np.ndarray, size: int) -> list[tuple[dict[int, int], float]]:
    """Patterns and their fractional uses, which together hold each length ``counts[length]`` times.

    The simplex method starts from greedy patterns. Of all solutions, the number
    of sequences is minimal within ``TOLERANCE``, unless ``MAX_COLUMNS`` are added first.
    """
    lengths = np.flatnonzero(counts)
    start = _greedy(counts, size, whole=False)
    row = {int(n): i for i, n in enumerate(lengths)}
    column = lambda pattern: np.bincount([row[n] for n in pattern], list(pattern.values()), len(row))
    patterns, uses = [p for p, _ in start], np.array([x for _, x in start])
    fewest = lengths @ counts[lengths] / size
    if uses.sum() > fewest * (1 + TOLERANCE):
        inverse = np.linalg.inv(np.column_stack([column(p) for p in patterns]))
        for _ in range(MAX_COLUMNS):
            prices = np.full(size + 1, -np.inf)
            prices[lengths] = inverse.sum(axis=0)
            value, new = _best_pattern(prices, size)
            # The sequences needed are at least their number now over this value.
            if value <= 1 + TOLERANCE or uses.sum() <= fewest * (1 + TOLERANCE):
                break
            change = inverse @ column(new)
            steps = np.where(change > 1e-9, uses / np.maximum(change, 1e-9), np.inf)
            out = int(steps.argmin())
            step = steps[out]
            uses = np.maximum(uses - step * change, 0)
            patterns[out], uses[out] = new, step
            inverse[out] /= change[out]
            change[out] = 0
            inverse -= np.outer(change, inverse[out])
    return list(zip(patterns, uses.tolist(), strict=True))


@dataclass
class Plan:
    """Places of all documents in order of length: runs of documents that fill a pattern, or that are joined end to end.

    ``first`` is the number of documents before each run and ``length`` their
    length. In a pattern used ``times`` times, one document after the other goes
    to the next sequence from ``sequence`` on, at ``offset``, and again from
    ``sequence`` on behind these. Runs with ``times`` 0 go on at ``offset`` in the
    row of joined documents, which is cut into sequences from ``joined`` on, the
    rest into powers of two (ending at ``ends``), as these need no padding.
    """

    size: int
    before: np.ndarray
    first: np.ndarray
    length: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    joined: int
    full: int
    ends: np.ndarray

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Parts of documents: the document's index, and the part's skipped tokens, length, sequence and offset."""
        number = self.before[lengths] + ranks
        run = np.searchsorted(self.first, number, "right") - 1
        at, times = number - self.first[run], self.times[run]
        packed = times > 0
        turn, k = np.divmod(at, np.maximum(times, 1))
        # Joined documents: their first and last token tell the sequences that they touch.
        start = np.where(packed, 0, self.offset[run] + at * lengths)
        first, last = self._sequence(start), self._sequence(start + lengths - 1)
        parts = np.where(packed, 1, last - first + 1)
        index = np.repeat(np.arange(len(lengths)), parts)
        own = np.arange(len(index)) - np.repeat(np.cumsum(parts) - parts, parts)
        sequence = first[index] + own
        low = np.maximum(self._start(sequence), start[index])
        high = np.minimum(self._start(sequence + 1), (start + lengths)[index])
        packed = packed[index]
        return (
            index,
            np.where(packed, 0, low - start[index]),
            np.where(packed, lengths[index], high - low),
            np.where(packed, (self.sequence[run] + k)[index], self.joined + sequence),
            np.where(packed, (self.offset[run] + turn * lengths)[index], low - self._start(sequence)),
        )

    def _sequence(self, token: np.ndarray) -> np.ndarray:
        """Number of the joined sequence that holds a token."""
        rest = token - self.full * self.size
        return np.where(rest < 0, token // self.size, self.full + np.searchsorted(self.ends, rest, "right"))

    def _start(self, sequence: np.ndarray) -> np.ndarray:
        """First token of a joined sequence."""
        ends = np.r_[0, self.ends, self.ends[-1:]]
        rest = np.clip(sequence - self.full, 0, len(ends) - 1)
        return np.where(sequence < self.full, sequence * self.size, self.full * self.size + ends[rest])


def packing_plan(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> Plan:
    """Plan for ``counts[length]`` documents of each length up to ``size``."""
    counts = np.asarray(counts, np.int64)
    left, short = counts.copy(), counts.copy()
    short[size] = 0
    used = [({size: 1}, int(counts[size]))]
    if short.any():
        used += [(pattern, int(uses)) for pattern, uses in cutting_patterns(short, size)]
    runs, sequence = [], 0

    def use(pattern: dict[int, int], times: int) -> None:
        nonlocal sequence
        times = min([times, *(int(left[n]) // k for n, k in pattern.items())])
        if not times or size - sum(n * k for n, k in pattern.items()) > size * EMPTY_SHARE:
            return
        offset = 0
        for n, k in pattern.items():
            runs.append((n, k * times, times, sequence, offset))
            offset += n * k
            left[n] -= k * times
        sequence += times

    for pattern, times in used:
        use(pattern, times)
    # What rounding left over.
    for pattern, times in _greedy(left, size, whole=True):
        use(pattern, times)
    tokens = 0
    for n in np.flatnonzero(left).tolist():
        runs.append((n, int(left[n]), 0, 0, tokens))
        tokens += n * int(left[n])
    runs.sort(key=lambda r: r[0])
    length, documents, times, sequences, offsets = np.array(runs, np.int64).reshape(-1, 5).T
    full, rest = divmod(tokens, size)
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    before = np.cumsum(counts) - counts
    return Plan(size, before, np.cumsum(documents) - documents, length, times, sequences, offsets, sequence, full, np.cumsum(powers, dtype=np.int64))


def token_pieces(documents: DataFrame, spec: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of ``documents(doc_id, text)`` in pieces of at most ``size``, with their rank by length in their partition.

    ``ids`` holds little-endian unsigned 32-bit integers. ``end_id`` follows each document.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ranks = TaskContext.get().partitionId(), [0] * (size + 1)
        end = np.array([end_id], "<u4").tobytes()
        for some, found in encoded(batches, spec):
            rows = []
            for doc_id, ids in zip(some, found, strict=True):
                own, total = ids.tobytes() + end, len(ids) + 1
                for start in range(0, total, size):
                    length = min(size, total - start)
                    rows.append((part, doc_id, start, total, length, ranks[length], own[4 * start : 4 * (start + length)]))
                    ranks[length] += 1
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "doc_tokens", "length", "rank", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _places(plan: Plan) -> Column:
    @F.arrow_udf(PLACES)
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        index, *values = plan.places(length.to_numpy().astype(np.int64), rank.to_numpy())
        fields = [("skip", pa.int32()), ("length", pa.int32()), ("sequence_id", pa.int64()), ("offset", pa.int32())]
        parts = pa.StructArray.from_arrays([pa.array(v.astype(t.to_pandas_dtype())) for v, (_, t) in zip(values, fields, strict=True)], fields=[pa.field(*f) for f in fields])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(index, np.arange(len(length) + 1)), pa.int32()), parts)

    return places("length", "rank")


def packed(documents: DataFrame, spec: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into sequences of at most ``size`` tokens.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens`` (ids of the document),
    ``sequence_id``, ``offset`` (its place there) and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text is just ``end_id``. Repeated
    rows are documents of their own, and other columns are ignored.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, spec, size, end_id), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each partition and length. Written, so that the planner knows its size.
    ranks = stored(counts.select("part", "length", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "length-ranks")
    histogram = np.zeros(size + 1, np.int64)
    for row in ranks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # At most `size` rows.
        histogram[row["length"]] = row["n"]
    if not histogram.any():
        return spark.createDataFrame([], "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    ranked = pieces.join(ranks.select("part", "length", "before"), ["part", "length"]).withColumn("rank", F.col("rank") + F.col("before"))
    parts = ranked.select("doc_id", "start", "doc_tokens", "ids", F.explode(_places(packing_plan(histogram, size))).alias("p"))
    return parts.select(
        "doc_id",
        (F.col("start") + F.col("p.skip")).alias("start"),
        F.col("p.length").cast("long").alias("length"),
        "doc_tokens",
        "p.sequence_id",
        F.col("p.offset").cast("long").alias("offset"),
        F.substring("ids", F.col("p.skip") * 4 + 1, F.col("p.length") * 4).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences ``(sequence_id, ids)`` from the pieces of :func:`packed`."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(own, F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the ``documents`` table in ``sf_dir``, with a CRC-32 of each piece's ids in place of the ids.

    The tokenizer comes from the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_spec())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
