"""Draw documents that resemble a target text collection, by importance resampling.

Texts are described by hashed features: runs of one to three words, counted in a
fixed number of buckets (Xie et al., "Data selection for language models via
importance resampling"). A bucket more frequent in the target than in the corpus
raises a document's weight. Random noise on the weights, fixed by the document's
id, makes taking the highest scores a draw without replacement.

Texts are handled in batches: joined by a separator, one pass of a regular
expression finds the words of all, and the places where texts begin tell which
runs of words would cross from one text to the next. The CRC-32 of a run follows
from those of its words, so no run is ever put together as a string.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.storage import stored

# Words in lower-cased UTF-8: digits, the letters a to z, and all characters beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
LONGEST_RUN = 3
BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
# Texts are joined up to about so many bytes.
BATCH_BYTES = 1 << 22


def _shift_tables() -> tuple[np.ndarray, np.ndarray]:
    """Tables that move a CRC-32 on by 0 to 63 zero bytes, and by 64, 128, 256, ... of them.

    Moving on is linear, so a table holds the results for each value of each of the four bytes.
    """
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = byte >> 1 ^ np.where(byte & 1, np.uint32(0xEDB88320), np.uint32(0))
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    near = [values]
    for _ in range(64):
        near.append(near[-1] >> 8 ^ byte[near[-1] & 255])
    far = [near.pop()]
    for _ in range(30):
        far.append(_moved(far[-1][None], np.zeros((4, 256), int), far[-1]))
    return np.stack(near), np.stack(far)


def _moved(tables: np.ndarray, table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[table, 0, crc & 255] ^ tables[table, 1, crc >> 8 & 255] ^ tables[table, 2, crc >> 16 & 255] ^ tables[table, 3, crc >> 24]


NEAR, FAR = _shift_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of strings put together, from those of their two parts and the length of the second."""
    crc, rest = _moved(NEAR, right_bytes & 63, left), right_bytes >> 6
    for power in range(int(rest.max(initial=0)).bit_length()):
        own = np.flatnonzero(rest >> power & 1)
        crc[own] = _moved(FAR, np.full(len(own), power), crc[own])
    return crc ^ right


def word_runs(texts: list[bytes], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of each run of one to three words in UTF-8 ``texts``, and each text's number of words."""
    joined = b"\0".join(texts).lower()
    starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    found = list(WORDS.finditer(joined))
    text = np.searchsorted(starts, np.fromiter((m.start() for m in found), np.int64, len(found)), "right") - 1
    words = [m[0] for m in found]
    size = np.fromiter(map(len, words), np.int64, len(words))
    crc = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    spaced = joined_crc(np.full(len(crc), zlib.crc32(b" "), np.uint32), crc, size)
    owners, runs, run = [text], [crc % buckets], crc
    for more in range(1, LONGEST_RUN):
        run = joined_crc(run[:-1], spaced[more:], size[more:] + 1)
        inside = text[more:] == text[: len(run)]
        owners.append(text[: len(run)][inside])
        runs.append(run[inside] % buckets)
    return np.concatenate(owners), np.concatenate(runs), np.bincount(text, minlength=len(texts))


def _batches(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null ones as empty, in lists of about ``BATCH_BYTES``."""
    some, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        some.append(text or b"")
        size += len(some[-1])
        if size >= BATCH_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of all ``texts(text)`` fall in each bucket."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in _batches(batch.column(0)):
                total += np.bincount(word_runs(some, buckets)[1], minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(counts, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # At most `buckets` rows.
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target, with one added to each count."""
    corpus_total, target_total = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * corpus_total / ((corpus + 1.0) * target_total))).astype(np.int64)


def resampled(
    documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the ``documents(doc_id, text)`` that have ``least_words``, towards the texts of ``target(text)``.

    Returns for every document ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, which is null if it isn't drawn. A null text has no words.
    Equal scores go by ``doc_id``, nulls first. Repeated rows are documents of
    their own, and other columns are ignored. An empty target prefers rare words.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))

    @F.arrow_udf("struct<words: long, n_features: long, weight: long>")
    def weighed(texts: pa.Array) -> pa.Array:
        columns = [[np.empty(0, np.int64)] for _ in range(3)]
        for some in _batches(texts):
            text, bucket, words = word_runs(some)
            columns[0].append(words)
            columns[1].append(np.bincount(text, minlength=len(some)))
            columns[2].append(np.bincount(text, gains[bucket], len(some)).astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["words", "n_features", "weight"])

    found = documents.select(F.col("doc_id").cast("long"), weighed(F.col("text").cast("string")).alias("w")).select("doc_id", "w.*")
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((hashed.cast("double") + 0.5) / 4294967296.0)))
    enough = F.col("words") >= least_words
    scored = found.select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), enough.alias("enough"))
    # Sorted by ranges of scores, so that ranks need only the number of rows in the ranges before.
    order = [F.col("enough").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()  # The partition from bit 33 on, then the row in it.
    ordered = stored(ordered.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row")), "scores")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.count_if("enough").alias("drawable"))
    parts = Window.orderBy("part")  # One row for each partition.
    before = sizes.select(
        "part",
        F.coalesce(F.sum("rows").over(parts.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.expr("sum(drawable) OVER ()").alias("drawable"),
    )
    rank = F.col("before") + F.col("row") + 1
    drawn = F.col("enough") & (rank <= F.floor(F.col("drawable") * percent / 100))
    return ordered.join(F.broadcast(before), "part").select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw from the ``documents`` table in ``sf_dir`` towards the texts of its ``benchmark`` table."""
    return resampled(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
