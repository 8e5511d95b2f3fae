"""Exact top-k inner products, with vectors bucketed by length.

As in LEMP (Teflioudi et al.), a bucket holds vectors of similar length. What a
query has found in the bucket of the longest ones gives the score to beat. From
it follows, for each other bucket, the least cosine that can still matter:
above 1 the bucket is skipped, a high one rules out vectors by single
coordinates, and a low one by their lengths. What remains is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.embeddings import matrix
from tillwright.llm.storage import stored

SCALE = 256
TOP = 5
QUERY_STEP = 50
BUCKET_VECTORS = 16_384
# Queries that meet a bucket in one piece.
BLOCK_QUERIES = 4096
# From this local cosine on, coordinates rule out more than they cost.
COORDINATE_COSINE = 0.7
COORDINATES = 4
# Room for rounding in the bounds; products themselves are exact.
SLACK = 1e-9

_SCORED = "query_id long, vec_id long, score long"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; beyond the range of a long, its nearest end."""
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[-1]
    if bound < 2**53:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(left) @ whole(right).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest scores of each query (a row of ``scores``), ties to the smaller id, its own id left out."""
    others = query_ids[:, None] != ids[None]
    if scores.shape[1] > top:
        # A query's own id may come with several vectors, none of which takes a place.
        ranked = np.where(others, scores, np.iinfo(np.int64).min)
        others &= scores >= np.partition(ranked, -top, axis=1)[:, -top][:, None]
    rows, columns = np.nonzero(others)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    rows, columns = rows[rank < top], columns[rank < top]
    return query_ids[rows], ids[columns], scores[rows, columns]


def candidates(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, beat: float) -> np.ndarray:
    """Places of the vectors that may reach the score ``beat``. ``lengths`` fall; none is 0 if ``beat`` is positive."""
    size = np.linalg.norm(query)
    if beat <= 0 or not size:
        return np.arange(len(vectors))
    long_enough = int(np.searchsorted(-lengths, -beat / size * (1 - SLACK), side="right"))
    if not long_enough:
        return np.empty(0, np.int64)
    cosine = min(1.0, beat / (size * lengths[0])) * (1 - SLACK)
    found = np.arange(long_enough)
    if cosine < COORDINATE_COSINE:
        return found
    # A unit vector within this cosine of the query differs from it by a bounded amount in each coordinate.
    for f in np.argsort(-np.abs(query))[:COORDINATES]:
        own = query[f] / size
        middle, spread = own * cosine, np.sqrt(max(0.0, (1 - own**2) * (1 - cosine**2))) + SLACK
        low = middle - spread if own > -cosine else -1 - SLACK
        high = middle + spread if own < cosine else 1 + SLACK
        coordinate = vectors[found, f] / lengths[found]
        found = found[(coordinate >= low) & (coordinate <= high)]
    return found


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query with all other vectors.

    Both tables are ``(vec_id, vector)`` with whole numbers as doubles, and one
    row for each id and vector. Returns ``(query_id, rank, vec_id, score)``, with
    ties to the smaller ``vec_id`` and all vectors where there are fewer than
    ``top``. A vector meets only those with as many components, and none of its own id.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    buckets = max(1, -(-vectors.count() // BUCKET_VECTORS))
    held = stored(
        vectors.withColumns({"dim": F.size("vector"), "length": size})
        .repartitionByRange(buckets, F.col("dim"), F.col("length").desc(), F.col("vec_id"))
        .withColumn("bucket", F.spark_partition_id()),
        "length-buckets",
    )
    # One row for each bucket and number of components, which is two or three numbers for thousands of vectors.
    longest: dict[int, list[tuple[int, float]]] = {}
    for dim, bucket, length in held.groupBy("dim", "bucket").agg(F.max("length")).orderBy("dim", "bucket").collect():
        longest.setdefault(dim, []).append((bucket, length))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    asked = queries.withColumn("block", F.expr(f"int(pmod(xxhash64(vec_id), {blocks}))"))

    def meet(sent: DataFrame, used: DataFrame) -> DataFrame:
        """Scores of queries ``(vec_id, vector, block, dim, bucket, beat)`` in the buckets they are sent to."""

        def scored(table: pa.Table) -> pa.Table:
            asking = table.column("asking").to_numpy()
            ids, vectors_, beat = table.column("vec_id").to_numpy(), matrix(table.column("vector")), table.column("beat").to_numpy()
            lengths = np.linalg.norm(vectors_, axis=1)
            order = np.argsort(-lengths, kind="stable")
            order = order[~asking[order]]
            theirs, their_ids, lengths = vectors_[order], ids[order], lengths[order]
            found, open_ = [], []
            for i in np.flatnonzero(asking):
                some = candidates(vectors_[i], theirs, lengths, beat[i])
                if len(some) > len(theirs) // 4:
                    open_.append(i)  # Many remain: these queries are multiplied together.
                elif len(some):
                    found.append(best(ids[i : i + 1], their_ids[some], products(vectors_[i : i + 1], theirs[some]), top))
            for start in range(0, len(open_), 256):
                some = np.array(open_[start : start + 256])
                if len(theirs):
                    found.append(best(ids[some], their_ids, products(vectors_[some], theirs), top))
            columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
            return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

        stored_side = used.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
            "bucket", "dim", "block", "vec_id", "vector", F.lit(0.0).alias("beat"), F.lit(False).alias("asking")
        )
        return (
            sent.select("bucket", "dim", "block", "vec_id", "vector", "beat", F.lit(True).alias("asking"))
            .union(stored_side).groupBy("bucket", "dim", "block").applyInArrow(scored, _SCORED)
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the buckets, after the first, whose longest vector may reach its score to beat."""
        for batch in batches:
            reached = []
            for vector, beat in zip(batch.column("vector").to_pylist(), batch.column("beat").to_pylist(), strict=True):
                size = float(np.linalg.norm(vector))
                reached.append([b for b, length in longest.get(len(vector), [])[1:] if length * size * (1 + SLACK) >= beat])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reached, pa.list_(pa.int32()))], [*batch.schema.names, "buckets"])

    dims = {dim: found[0][0] for dim, found in longest.items()}
    first = F.element_at(F.create_map(*[F.lit(x) for pair in (dims or {0: 0}).items() for x in pair]), F.size("vector"))
    asked = asked.withColumns({"dim": F.size("vector"), "bucket": first})
    start = stored(
        meet(asked.withColumn("beat", F.lit(float("-inf"))), held.join(F.broadcast(asked.sparkSession.createDataFrame(list(dims.items()), "dim int, bucket int")), ["dim", "bucket"])),
        "first-products",
    )
    # Without `top` scores so far, there is nothing to beat yet.
    beat = start.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= top, F.min("score")).cast("double").alias("beat"))
    schema = "vec_id long, vector array<double>, block int, dim int, beat double, buckets array<int>"
    sent = (
        asked.join(beat, "vec_id", "left").select("vec_id", "vector", "block", "dim", F.coalesce("beat", F.lit(float("-inf"))).alias("beat"))
        .mapInArrow(send, schema).withColumn("bucket", F.explode("buckets"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return start.union(meet(sent, held)).withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def top_embeddings(embeddings: DataFrame, step: int = QUERY_STEP, top: int = TOP) -> DataFrame:
    """Search ``embeddings(vec_id, embedding)`` for the vectors whose id ``step`` divides.

    Each component ``x`` counts as ``floor(256 * x)``. Returns ``(query_id, rank,
    vec_id, score)``. Rows without id take no part, nor do vectors that are null
    or hold null or non-finite components. Repeated rows count once; of a query
    id with several vectors the greatest is asked for.
    """
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    whole = F.expr(f"transform(embedding, x -> double(floor(double(x) * {SCALE}D)))")
    vectors = stored(
        embeddings.where("vec_id IS NOT NULL").where(finite).select(F.col("vec_id").cast("long"), whole.alias("vector")).distinct(), "whole-vectors"
    )
    queries = vectors.where(F.col("vec_id") % step == 0).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return top_products(vectors, queries, top)


def top_embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top products among the ``embeddings`` table in ``sf_dir``."""
    return top_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
