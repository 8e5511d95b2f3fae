"""Shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts as one shard for all rows;
a shard over the byte limit is split on the next hash bit, the others stay as
they are. All splits of several levels are found from one histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwright.llm.storage import shared_path, stored

MAX_SHARD_BYTES = 64 << 20
# Hash bits that one pass over the rows looks at.
LEVELS = 12
# The address starts with 64 bits from the key. Keys too large for one shard add 64 from each row's place in the input.
KEY_BITS = 64
ADDRESS_BITS = 128


def _bits(number: Column) -> Column:
    return F.lpad(F.bin(F.xxhash64(number)), 64, "0")


def _directory(addresses: DataFrame, max_bytes: int, depth: int, end: int) -> tuple[list[tuple[int, DataFrame]], bool]:
    """Shards of ``addresses(address, bytes)`` by address bits from ``depth`` to ``end``, and whether that parts all rows.

    Each table ``(leaf, found)`` gives the shard of the addresses that start with ``leaf``, next to the leaves' length.
    """
    tables = []
    while depth < end:
        last = min(depth + LEVELS, end)
        leaf = F.substring("address", 1, last).alias("leaf")
        leaves = stored(addresses.groupBy(leaf).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "shard-leaves")
        levels = leaves.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(last)))).withColumn(
            "shard", F.expr("substring(leaf, 1, depth)")
        )
        fits = (
            levels.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
            .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1))
        )
        # The first level at which a leaf's bucket fits is where splitting stops.
        found = stored(
            levels.select("leaf", "shard").join(fits, "shard").groupBy("leaf")
            .agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), F.length("shard")).alias("found")),
            "shard-directory",
        )
        tables.append((last, found))
        if leaves.join(found, "leaf", "left_anti").isEmpty():
            return tables, True
        addresses, depth = stored(addresses.select("*", leaf).join(found, "leaf", "left_anti").drop("leaf"), "shard-addresses"), last
    return tables, False


def _looked_up(rows: DataFrame, tables: list[tuple[int, DataFrame]]) -> DataFrame:
    """``rows`` with their shard as ``found``; null for addresses that the directory does not part."""
    for last, table in tables:
        names = table.select(F.col("leaf").alias(f"leaf_{last}"), F.col("found").alias(f"found_{last}"))
        rows = rows.join(names, F.substring("address", 1, last) == F.col(f"leaf_{last}"), "left")
    return rows.select("row", "address", "bytes", F.coalesce(*[f"found_{last}" for last, _ in tables]).alias("found"))


def _dealt(rows: DataFrame, key: Column, size: Column, max_bytes: int) -> tuple[DataFrame, int]:
    """Each of ``rows`` with its own shard, and the number of shards.

    The rows are ``(row, bytes, found)``, ``found`` being ``(shard, shard_bytes, shard_rows)``.
    """
    rows = rows.select(F.struct("*").alias("row"), _bits(key).alias("address"), F.coalesce(size.cast("long"), F.lit(0)).alias("bytes"))
    tables, done = _directory(stored(rows.select("address", "bytes"), "shard-addresses"), max_bytes, 0, KEY_BITS)
    dealt, directory = _looked_up(rows, tables), [table for _, table in tables]
    if not done:
        # Places differ from one reading of the input to the next, so these rows are written down with them.
        place = F.concat("address", _bits(F.monotonically_increasing_id())).alias("address")
        large = stored(dealt.where("found IS NULL").select("row", place, "bytes"), "shard-large-keys")
        tables, _ = _directory(large.select("address", "bytes"), max_bytes, KEY_BITS, ADDRESS_BITS)
        dealt = dealt.where("found IS NOT NULL").union(_looked_up(large, tables))
        directory += [table for _, table in tables]
    return dealt.drop("address"), sum(table.select("found.shard").distinct().count() for table in directory)


def assign_shards(sizes: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Deal rows ``sizes(key, bytes)`` out to shards: ``(key, bytes, shard, shard_bytes, shard_rows)``.

    ``shard`` is the hash prefix, as 0 and 1 in text; it is empty if all rows
    fit into one shard. No shard exceeds ``max_bytes``, but for a single row
    that does. Rows with the same key, or a null one, stay together as long as
    they fit. Null sizes count as 0. There is one output row for each input row.
    """
    return _dealt(sizes.select("key", "bytes"), F.col("key"), F.col("bytes"), max_bytes)[0].select("row.key", "bytes", "found.*")


def shard_column(schema: StructType) -> str:
    """Name of the column that holds the shard: ``shard``, with underscores behind it if documents have such a column."""
    name, taken = "shard", {f.name.lower() for f in schema}
    while name in taken:
        name += "_"
    return name


def write_shards(documents: DataFrame, key: Column, size: Column, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write ``documents`` to ``path`` as Parquet, one folder for each shard, named after :func:`shard_column`.

    Rows are dealt out as by :func:`assign_shards`, with keys and sizes from the
    columns ``key`` and ``size``; keys may repeat. A folder's name has a ``b``
    before the hash prefix.
    """
    name = shard_column(documents.schema)
    dealt, shards = _dealt(documents, key, size, max_bytes)
    named = dealt.select("row.*", F.concat(F.lit("b"), "found.shard").alias(name))
    named.repartition(max(shards, 1), name).write.partitionBy(name).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents in the shards under ``path``, and the hash prefix as :func:`shard_column`; ``schema`` is that of the documents."""
    name = shard_column(schema)
    files = spark.read.schema(StructType([*schema, StructField(name, StringType())])).parquet(path)
    return files.withColumn(name, F.substring(name, 2, ADDRESS_BITS))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document to a shard, by the bytes of its text, and list what the shards hold.

    Returns ``(doc_id, bytes, shard, shard_bytes, shard_rows)``, as read from the files.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = shared_path(spark, "shards")
    write_shards(documents, F.col("doc_id"), F.octet_length("text"), path)
    size = F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("bytes")
    rows = stored(read_shards(spark, path, documents.schema).select("doc_id", size, F.col(shard_column(documents.schema)).alias("shard")), "shard-contents")
    totals = rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return rows.join(totals, "shard").select("doc_id", "bytes", "shard", "shard_bytes", "shard_rows")
