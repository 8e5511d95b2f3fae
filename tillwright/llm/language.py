"""Language of a text by how well known languages compress it.

Each language has a Zstandard dictionary made of its own raw text. A text is
compressed with every dictionary and belongs to the language that leaves the
fewest bytes. If the next best leaves hardly more, the answer is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# The dictionaries are fitted on so many texts of each language; longer ones count with so many characters from their first letter on.
TEXTS_PER_LANGUAGE = 64
LONGEST_SAMPLE_TEXT = 8192
# A text is compressed in pieces, so that the dictionary counts throughout.
PIECE_BYTES = 4096
LEVEL = 6
# Smallest share of bytes that the best language must save against the next.
MIN_MARGIN = 0.01

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """The text in lower case, with everything but letters collapsed to single spaces."""
    return _NO_LETTERS.sub(" ", (text or "").lower())


def fit_dictionaries(labelled: DataFrame) -> dict[str, str]:
    """Dictionary text for each language in ``labelled(text, lang)``, the most common language first.

    At most :data:`TEXTS_PER_LANGUAGE` distinct texts of a language are taken,
    those with the smallest hashes, so the sample's size does not depend on the
    table's. Rows without text or language are passed over.
    """
    from_letter = F.substring(F.regexp_replace("text", r"\A\P{L}+", ""), 1, LONGEST_SAMPLE_TEXT)
    piece = F.when(F.length("text") > LONGEST_SAMPLE_TEXT, from_letter).otherwise(F.col("text")).alias("text")
    rows = labelled.where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").select("lang", piece).withColumn("h", F.xxhash64("text"))
    found = rows.groupBy("lang", "h").agg(F.count("*").alias("n"))
    common = {r.lang: r.n for r in found.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = {(r.lang, r.h) for r in found.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE).collect()}
    texts = {}
    for r in rows.where(F.col("h").isin([h for _, h in chosen])).dropDuplicates(["lang", "h"]).collect():
        if (r.lang, r.h) in chosen:
            texts.setdefault(r.lang, []).append((r.h, letters(r.text)))
    return {lang: "\n".join(t for _, t in sorted(texts[lang])) for lang in sorted(texts, key=lambda x: (-common[x], x))}


def classifier(dictionaries: dict[str, str]) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and margin; on a tie the more common language wins."""
    coders = {}
    for lang, text in dictionaries.items():
        data = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        coders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)

    def classify(text: str | None) -> tuple[str, float]:
        cleaned = letters(text)
        if not coders or not any(c.isalpha() for c in cleaned):
            return UNDETERMINED, 0.0
        data = cleaned.encode("utf-8", "replace")
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = {lang: sum(len(coder.compress(p)) for p in pieces) for lang, coder in coders.items()}
        best, *others = sorted(sizes, key=sizes.get)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0

    return classify


def language(text: Column | str, dictionaries: dict[str, str]) -> Column:
    """Struct ``(lang, margin)`` of a text column.

    ``lang`` is a fitted language, or ``und`` for a text that is null or has no
    letter; ``margin``, from 0 to 1, is the share of bytes saved against the
    next best language.
    """

    @F.arrow_udf("lang string, margin double")
    def classified(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = classifier(dictionaries)
        for batch in texts:
            found = [classify(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "margin"]
            )

    return classified(text)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document: ``(doc_id, held_out, lang_pred, score, rejected)``.

    The dictionaries are fitted on labelled documents outside the held-out
    fifth, so its labels measure accuracy. ``score`` is the margin; a narrow
    one is marked as rejected.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language("text", fit_dictionaries(documents.where(~_held_out())))
    return documents.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        (F.col("found.margin") < MIN_MARGIN).alias("rejected"),
    )


def identified(documents: DataFrame) -> DataFrame:
    """The documents whose language is clear, with dictionaries fitted on their own labels."""
    found = language("text", fit_dictionaries(documents.select("text", "lang")))
    # The row travels as one struct, so that none of its names can clash.
    rows = documents.select(F.struct("*").alias("row"), found.alias("found"))
    return rows.where(F.col("found.margin") >= MIN_MARGIN).select("row.*")
