"""Token ids of documents in compact files of 64-bit words.

Ids are packed by Simple-8b (Anh and Moffat): the top four bits of a word, its
selector, say how many ids the other 60 bits hold and how wide each is. An id
too wide for 60 bits goes to a list of exceptions and leaves its place in that
list behind. Each block of ids starts a new word; the places of these words are
kept, so any block can be decoded by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.storage import shared_path
from tillwright.llm.word_encoder import encoded, tokenizer_spec

END_ID = 1
BLOCK_IDS = 1024
# Documents are written together in records of about so many ids.
RECORD_IDS = 1 << 18

# Ids in a word and bits for each, by selector. Selector 15 holds the place of an exception.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
# The least of these widths for an id of so many bits. Above 52 bits, where the number of bits is rounded, it is 60 anyway.
FITTING = WIDTHS[1:][np.searchsorted(WIDTHS[1:], np.arange(61))].astype(np.uint8)
EXCEPTION = 1 << 59
RECORD = "part int, record long, doc_ids array<long>, lengths array<long>, words binary, blocks array<long>, exceptions array<long>"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned 64-bit ids: the words, the first word of each block, and the exceptions."""
    values = ids.astype(np.uint64)
    wide = values >= EXCEPTION
    exceptions = values[wide]
    values[wide] = EXCEPTION + np.arange(len(exceptions), dtype=np.uint64)
    n = len(values)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64), exceptions
    # For each place, the first selector (so the most ids) that fits what follows in its block.
    left = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), n)
    last = (n - 1) // BLOCK_IDS * BLOCK_IDS
    left[last:] = np.arange(n - last, 0, -1)
    widest = FITTING[np.frexp(values.astype(np.float64))[1]]
    choice, reach = np.full(n, 15, np.uint8), 1
    for selector in range(14, -1, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        if n < count:
            break
        # The widest id among the next `count`, from two overlapping runs of the last length.
        widest = np.maximum(widest[: n - count + 1], widest[count - reach :])
        reach = count
        fits = (widest <= width) & (left[: len(widest)] >= count)
        if not fits.any():
            break
        # What fits here has fitted every selector above.
        choice[: len(widest)] -= fits
    # All blocks step through their ids side by side.
    at, ends, begins = np.arange(0, n, BLOCK_IDS), np.r_[np.arange(BLOCK_IDS, n, BLOCK_IDS), n], np.zeros(n, bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[choice[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    starts = np.flatnonzero(begins)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        if width := int(WIDTHS[selector]):
            own = np.flatnonzero(selectors == selector)
            first, word = starts[own], words[own]
            for k in range(COUNTS[selector]):
                word |= values[first + k] << np.uint64(k * width)
            words[own] = word
    return words, np.flatnonzero(starts % BLOCK_IDS == 0), exceptions


def unpack(words: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """The ids that :func:`pack` packed, from all words or from those of some blocks."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        own = np.flatnonzero(selectors == selector)
        if width := int(WIDTHS[selector]):
            mask = np.uint64((1 << width) - 1)
            for k in range(COUNTS[selector]):
                values[starts[own] + k] = words[own] >> np.uint64(k * width) & mask
    wide = values >= EXCEPTION
    values[wide] = exceptions[(values[wide] - np.uint64(EXCEPTION)).astype(np.int64)]
    return values


def write_token_files(documents: DataFrame, spec: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``documents(doc_id, text)`` and write their ids to ``path`` in order of ``doc_id``, nulls first.

    ``spec`` is a tokenizer file's JSON. Each document ends with ``end_id``; a
    null text counts as empty. Each Parquet row is a record of whole documents:
    their ids and lengths, the packed words, the first word of each block and
    the exceptions. ``part`` and ``record`` give the order of the records.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, record = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, size, end = [], [], [], 0, np.array([end_id], np.uint32)

        def rows() -> pa.RecordBatch:
            words, blocks, exceptions = pack(np.concatenate(ids))
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (doc_ids, lengths, blocks, exceptions.view(np.int64))]
            columns = [pa.array([part], pa.int32()), pa.array([record], pa.int64()), lists[0], lists[1], pa.array([words.astype("<u8").tobytes()]), lists[2], lists[3]]
            return pa.RecordBatch.from_arrays(columns, ["part", "record", "doc_ids", "lengths", "words", "blocks", "exceptions"])

        for some, found in encoded(batches, spec):
            for doc_id, own in zip(some, found, strict=True):
                doc_ids.append(doc_id)
                lengths.append(len(own) + 1)
                ids += [own, end]
                size += len(own) + 1
                if size >= RECORD_IDS:
                    yield rows()
                    record, size = record + 1, 0
                    doc_ids, lengths, ids = [], [], []
        if doc_ids:
            yield rows()

    ordered = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(packed, RECORD).write.parquet(path)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records in ``path`` with ``first``, the number of ids before each."""
    records = spark.read.schema(RECORD).parquet(path)
    sizes = records.select("part", "record", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = lambda over: F.coalesce(F.sum("n").over(over.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each file puts the files in order; records are counted file by file.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("outer"))
    starts = sizes.withColumn("inner", before(Window.partitionBy("part").orderBy("record"))).join(parts, "part")
    return records.join(starts.select("part", "record", (F.col("inner") + F.col("outer")).alias("first")), ["part", "record"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, first places in the whole sequence, ends in the record, and ids of each record."""
    for row in batch.to_pylist():
        ids = unpack(np.frombuffer(row["words"], "<u8"), np.array(row["exceptions"], np.int64).view(np.uint64))
        ends = np.cumsum(row["lengths"])
        yield row["doc_ids"], row["first"] + ends - np.array(row["lengths"]), ends, ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``: ``(doc_id, start, ids)``, ``start`` being the number of ids before them."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, ends, ids in _unpacked(batch):
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts), lists], ["doc_id", "start", "ids"])

    return _records(spark, path).mapInArrow(documents, "doc_id long, start long, ids array<long>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path`` by digest: ``(doc_id, start, n_tokens, ids_crc32)``.

    The digest is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, ends, ids in _unpacked(batch):
                counts, narrow = np.diff(ends, prepend=0), ids.astype("<u4")
                crcs = [zlib.crc32(narrow[end - n : end]) for end, n in zip(ends, counts, strict=True)]
                columns = [pa.array(x, pa.int64()) for x in (doc_ids, starts, counts, crcs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _records(spark, path).mapInArrow(digests, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token files and read them back: ``(doc_id, start, n_tokens, ids_crc32)``.

    The tokenizer comes from the folder that ``TOKENIZER_DIR`` names.
    """
    path = shared_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_spec(), path)
    return token_file_digests(spark, path)
