"""Spelling variants: words one edit apart, and the most frequent form that each leads to.

Words are compared through an index of grams of variable length (Li, Wang and
Yang, "VGRAM"): a gram that many words share is extended until it no longer is
frequent, so lists of words per gram stay short. From a word's own grams follows
which ones an edit at each of its places can affect. A word looks up the shortest
lists that leave one gram unaffected wherever the edit is; each word one edit
away is in one of these lists.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.storage import stored

# Runs of Latin-1 letters once A to Z are lower-cased. Two of the characters are signs, × and ÷.
WORDS = re.compile("[a-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
# One in so many pairs of document and word loses a letter, as a trial of the method on known misspellings.
MISSPELLED = 97
# Marks of a word's start and end; its grams hold them.
START, END = "<", ">"
SHORTEST_GRAM, LONGEST_GRAM = 2, 8
# A gram is in the dictionary if so many words hold it, or more, so that the dictionary has at most so many grams.
LEAST_WORDS, MOST_GRAMS = 25, 500_000
# Counts that a Python worker gathers before it hands them on.
COUNTS_AT_ONCE = 300_000


def _counted(counts: Counter) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    counts.clear()
    return batch


def counted_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of ``documents(doc_id, text)`` and how often they occur: ``(word, n)``.

    Where ``MISSPELLED`` divides the CRC-32 of ``<doc_id>:<word>``, the word
    lacks the letter at that checksum modulo its length.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(WORDS.findall((text or b"").lower().decode())).items():
                    if not (crc := zlib.crc32(word.encode(), start)) % MISSPELLED:
                        at = crc % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= least_length:
                        found[word] += n
                if len(found) >= COUNTS_AT_ONCE:
                    yield _counted(found)
        yield _counted(found)

    own = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(counts, "word string, n long")
    return own.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """Grams that many of the ``words(word)`` hold, with their number.

    The least number follows from that of all grams, so at most ``MOST_GRAMS`` reach it.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                marked = START + word + END
                found.update({marked[p : p + n] for n in range(SHORTEST_GRAM, LONGEST_GRAM + 1) for p in range(len(marked) - n + 1)})
                if len(found) >= COUNTS_AT_ONCE:
                    yield _counted(found)
        yield _counted(found)

    places = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    least = max(LEAST_WORDS, places * (LONGEST_GRAM - SHORTEST_GRAM + 1) // MOST_GRAMS + 1)
    grams = words.select("word").mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in grams.where(F.col("n") >= least).collect()}


def longest_gram(length: int) -> int:
    """Longest gram for comparing words of this length with others of the same or one more.

    With half of the marked word, an edit leaves a gram on one side at least.
    """
    return min(LONGEST_GRAM, (length + 2) // 2)


def word_grams(word: str, longest: int, known: dict[str, int]) -> list[tuple[str, int]]:
    """The gram at each place of a marked word, and how many characters decide which gram it is."""
    marked = START + word + END
    grams = []
    for p in range(len(marked) - 1):
        size, most = SHORTEST_GRAM, min(longest, len(marked) - p)
        while size < most and marked[p : p + size + 1] in known:
            size += 1
        grams.append((marked[p : p + size], min(size + 1, most)))
    return grams


def shortest_lists(grams: list[tuple[str, int]], known: dict[str, int]) -> set[int]:
    """Places of grams, rare ones first, of which one stays the same wherever a single edit is."""
    chosen, open_edits = set(), set(range(1, len(grams)))
    for p in sorted(range(len(grams)), key=lambda p: known.get(grams[p][0], 0)):
        if left := {i for i in open_edits if i < p or i >= p + grams[p][1]}:
            chosen.add(p)
            open_edits -= left
            if not open_edits:
                break
    return chosen


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` one edit apart, once each: ``(word, n, other, other_n)``.

    Words must be distinct and have three characters or more.
    """
    known = gram_dictionary(words)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(at, 2000).columns), strict=True):
                    # A word is compared with those of its length or one more, and with those of one less.
                    own = word_grams(word, longest_gram(len(word)), known)
                    chosen = shortest_lists(own, known)
                    rows += [(len(word), gram, p, p in chosen, word, n) for p, (gram, _) in enumerate(own)]
                    less = word_grams(word, longest_gram(len(word) - 1), known)
                    rows += [(len(word) - 1, gram, p, False, word, n) for p, (gram, _) in enumerate(less)]
                types = [pa.int32(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["length", "gram", "place", "chosen", "word", "n"])

    index = stored(words.select("word", "n").mapInArrow(entries, "length int, gram string, place int, chosen boolean, word string, n long"), "grams")
    probes = index.where("chosen").drop("chosen")
    others = index.select("length", "gram", F.col("place").alias("other_place"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    once = (F.length("other") > F.length("word")) | (F.col("other") > F.col("word"))
    # A letter more before the gram moves it on.
    close = (F.col("other_place") - F.col("place")).between(0, F.length("other") - F.length("word")) & once
    found = probes.join(others, ["length", "gram"]).where(close & (F.levenshtein("word", "other", 1) == 1))
    return found.select("word", "n", "other", "other_n").distinct()


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group ``words(word, n)`` by spelling: ``(word, form, root, n, n_near, form_n)``.

    A word's ``form`` is the most frequent word one edit away (of equals, the
    first in code-point order) if that is at least twice as frequent, else null.
    ``root`` is where forms lead to, ``n_near`` the number of words one edit away.
    """
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = both.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= 2 * F.col("n")
    near = stored(near.select("word", "n_near", F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n")), "forms")
    # Each turn doubles the steps taken. Counts double with each form, so there are few.
    roots = near.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    joined = words.join(near, "word", "left").join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def document_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the frequent words of the ``documents`` table in ``sf_dir``."""
    words = stored(counted_words(spark.read.parquet(f"{sf_dir}/documents.parquet")), "words")
    return spelling_variants(words)
