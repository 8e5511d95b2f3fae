"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the two together form a
grid of cells (Babenko and Lempitsky, "The Inverted Multi-Index"). Every vector
is stored in its nearest cell and visits the cells around it, nearest first,
until the target recall is reached; all vectors met there are then compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components, merge_labels
from tillwright.llm.storage import stored

MIN_COSINE = 0.95
# Share of pairs at exactly MIN_COSINE of which one vector must visit the other's cell; closer ones meet more often.
TARGET_RECALL = 0.999
# Vectors that the codebooks are fitted on, and of these the ones used to find how far visits must go.
SAMPLE_VECTORS = 20_000
PROBE_VECTORS = 1_000
# Mean number of vectors in a cell.
CELL_VECTORS = 800
# Vectors compared in one piece; a cell with more is dealt over several.
BLOCK_VECTORS = 4096


def usable(column: str) -> str:
    """SQL condition: the vector and all its components are given and finite, and it is not zero."""
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')"
    return f"{column} IS NOT NULL AND forall({column}, x -> {finite}) AND exists({column}, x -> x <> 0)"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row divided by its length; scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles."""
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def codebook(vectors: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``size`` clusters (k-means with a fixed seed)."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:size]].copy()
    for _ in range(rounds):
        nearest = distances(vectors, centres).argmin(axis=1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = vectors[nearest == k].mean(axis=0)
    return centres


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centre."""
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(1)[None]


def reach(units: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> float:
    """How much farther than the nearest cell a visit must go.

    For each vector ten partners at exactly ``cosine`` are made in random
    directions. In the given share of these pairs, at least one of the two
    finds the other's cell within the result.
    """
    units = np.tile(units, (10, 1))
    noise = np.random.default_rng(0).standard_normal(units.shape)
    noise = unit_rows(noise - (noise * units).sum(1, keepdims=True) * units + 1e-300)
    partners = cosine * units + np.sqrt(1 - cosine**2) * noise
    half, each, excess = units.shape[1] // 2, np.arange(len(units)), np.zeros((2, len(units)))
    for part, book in zip((np.s_[:half], np.s_[half:]), books, strict=True):
        own, other = distances(units[:, part], book), distances(partners[:, part], book)
        excess[0] += own[each, other.argmin(axis=1)] - own.min(axis=1)
        excess[1] += other[each, own.argmin(axis=1)] - other.min(axis=1)
    return float(np.quantile(excess.min(axis=0), recall, method="higher"))


def nearest_cells(first: np.ndarray, second: np.ndarray, farther: float) -> list[int]:
    """Multi-sequence traversal: cells by rising distance, while within ``farther`` of the nearest.

    ``first`` and ``second`` hold a vector's distances to the two codebooks. A
    cell (i, j) has number ``i * len(second) + j``.
    """
    by_first, by_second = first.argsort(), second.argsort()
    a, b = first[by_first].tolist(), second[by_second].tolist()
    limit, queue, seen, cells = a[0] + b[0] + farther, [(a[0] + b[0], 0, 0)], {(0, 0)}, []
    while queue:
        distance, i, j = heapq.heappop(queue)
        if distance > limit:
            break
        cells.append(int(by_first[i]) * len(b) + int(by_second[j]))
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heapq.heappush(queue, (a[i] + b[j], i, j))
    return cells


def _indexed(vectors: DataFrame, rows: int, dim: int, cosine: float, recall: float) -> DataFrame:
    """``(rep, copies, embedding, cell, visits)``: the cell that holds each vector and those it visits."""
    sample = vectors.orderBy(F.xxhash64("rep"), "rep").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    units = unit_rows(matrix(sample.column("embedding")))
    half, size = dim // 2, max(1, round((rows / CELL_VECTORS) ** 0.5))
    books = codebook(units[:, :half], size), codebook(units[:, half:], size)
    farther = reach(units[:PROBE_VECTORS], books, cosine, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own = unit_rows(matrix(batch.column("embedding")))
            first, second = distances(own[:, :half], books[0]), distances(own[:, half:], books[1])
            visits = [nearest_cells(a, b, farther) for a, b in zip(first, second, strict=True)]
            cells = pa.array([v[0] for v in visits], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, cells, pa.array(visits, pa.list_(pa.int64()))], [*batch.schema.names, "cell", "visits"]
            )

    return vectors.mapInArrow(placed, "rep long, copies long, embedding array<float>, cell long, visits array<long>")


def _contains(lists: pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """Whether each list (row) holds each of the sorted, distinct ``values`` (column)."""
    lists, found = lists.combine_chunks(), np.zeros((len(lists), len(values)), bool)
    flat, rows = lists.flatten().to_numpy(), pc.list_parent_indices(lists).to_numpy()
    if len(values):
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        held = values[at] == flat
        found[rows[held], at[held]] = True
    return found


def close_pairs(vectors: DataFrame, cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """Links among ``vectors(rep, copies, embedding)`` of one dimension: ``(a, b, links)``.

    For each vector ``a``, ``links`` adds up to the ``copies`` of all other
    vectors found within ``cosine``; the edges ``(a, b)`` connect what is linked.
    A pair counts for both vectors, whichever of them visits the other's cell.
    """
    dim = vectors.select(F.max(F.size("embedding"))).first()[0]
    index = stored(_indexed(vectors, vectors.count(), dim, cosine, recall), "multi-index")
    pieces = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK_VECTORS)).cast("int")
    # Pieces of each cell: of the vectors it holds, and of those that visit it.
    held = index.groupBy("cell").agg(pieces(F.count("*")).alias("held"))
    visited = index.select(F.explode("visits").alias("cell")).groupBy("cell").agg(pieces(F.count("*")).alias("visited"))
    cells = stored(held.join(visited, "cell"), "cells")
    own = "int(pmod(xxhash64(rep), {}))".format
    members = index.join(cells, "cell").select(
        "cell", F.expr(own("held")).alias("piece"), F.explode(F.expr("sequence(0, visited - 1)")).alias("by"), "rep", "copies", "embedding", "visits", F.lit(True).alias("member")
    )
    # A visitor brings its own cell in place of its visits.
    visitors = index.select("rep", "copies", "embedding", F.array("cell").alias("home"), F.explode("visits").alias("cell")).join(cells, "cell").select(
        "cell", F.explode(F.expr("sequence(0, held - 1)")).alias("piece"), F.expr(own("visited")).alias("by"), "rep", "copies", "embedding", "home", F.lit(False).alias("member")
    )

    def compared(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy()
        units, rep, copies = unit_rows(matrix(table.column("embedding"))), table.column("rep").to_numpy(), table.column("copies").to_numpy()
        ours, theirs = np.flatnonzero(~member), np.flatnonzero(member)
        labels, links = np.arange(len(rep)), np.zeros(len(rep), np.int64)
        homes, home = np.unique(table.column("visits").filter(pc.invert(table.column("member"))).combine_chunks().flatten(), return_inverse=True)
        returns = _contains(table.column("visits").filter(table.column("member")), homes)
        for start in range(0, len(ours), 512):
            mine = ours[start : start + 512]
            near = units[mine] @ units[theirs].T >= cosine
            near &= rep[mine][:, None] != rep[theirs][None]
            links[mine] = near @ copies[theirs]
            # Members that visit the visitor's cell find the pair there.
            links[theirs] += copies[mine] @ (near & ~returns[:, home[start : start + 512]].T)
            i, j = np.nonzero(near)
            labels = merge_labels(labels, mine[i], theirs[j])
        kept = (links > 0) | (labels != np.arange(len(rep)))
        return pa.table({"a": rep[kept], "b": rep[labels][kept], "links": links[kept]})

    return members.union(visitors).groupBy("cell", "piece", "by").applyInArrow(compared, "a long, b long, links long")


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = MIN_COSINE, recall: float = TARGET_RECALL) -> DataFrame:
    """Link all rows of ``embeddings(vec_id, embedding)`` with a cosine of at least ``cosine``.

    Returns ``(vec_id, n_links, component_id, kept)`` for each input row:
    how many other rows it is linked with directly, the smallest ``vec_id``
    reachable over links, and whether that is its own. Vectors of different
    lengths are never linked, nor are those that are null, zero, or hold null
    or non-finite components. Rows without ``vec_id`` count as copies of their
    vector, and have no component unless a row with an id holds the same one.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    good = rows.where(usable("embedding"))
    # Equal vectors collapse here, before any comparison.
    distinct = stored(
        good.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
        .where("rep IS NOT NULL").select("rep", "copies", "embedding"),
        "distinct-vectors",
    )
    found = None
    for (dim,) in distinct.select(F.size("embedding")).distinct().collect():
        pairs = close_pairs(distinct.where(F.size("embedding") == dim), cosine, recall)
        found = pairs if found is None else found.union(pairs)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = stored(found, "vector-links")
    groups = (
        distinct.join(found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
        .join(connected_components(found).withColumnRenamed("node", "rep"), "rep", "left")
        .select(F.col("embedding"), F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    )
    return rows.join(stored(groups, "vector-groups"), "embedding", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.expr("vec_id <=> coalesce(component_id, vec_id)").alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table in ``sf_dir``."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
