"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by the generalised pigeonhole principle: the 64 bits
are cut into parts and each part ``i`` gets its own threshold ``t_i``, with
``sum(t_i) = distance - parts + 1``. Two fingerprints within ``distance`` bits
are then within ``t_i`` bits in at least one part, so looking up close values
part by part finds every pair. Parts hold correlated bits, and a dynamic
program gives the thresholds for which the fewest candidates are expected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.components import connected_components, merge_labels
from tillwright.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Fingerprints of one part value that are compared in one piece; more are dealt over several.
BLOCK_ROWS = 8192
# Rows of one group handed to Python.
CELL_ROWS = 50_000
# Writing and shuffling a row takes about as long as comparing this many pairs.
PAIRS_PER_ROW = 100
# Fingerprints compared at once for every neighbour offset; longer runs go by blocks.
SHORT_RUN = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased and words are parted by ASCII white space,
    which is what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED) for shingle in zip(*shifted)), dtype="<u8"
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_hash, fp)`` of every document, ``fp`` being the fingerprint's 64 bits as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, text_hash long, fp long"
    )


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, over all of them, as a 64 x 64 matrix."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            ones = _bits(batch.column("fp").to_numpy(zero_copy_only=False)).astype(np.float32)
            total += ones.T @ ones
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j].astype(np.int64))], ["i", "j", "n"])

    out = np.zeros((BITS, BITS))
    for i, j, n in prints.select("fp").mapInArrow(counted, "i long, j long, n long").groupBy("i", "j").agg(F.sum("n")).collect():
        out[i, j] = n
    return out


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def plan_parts(both: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest cut of the bits into parts with thresholds: ``[(bit numbers, threshold)]``.

    ``both`` comes from :func:`bit_counts` and ``rows`` is the number of
    fingerprints. Parts with threshold -1 need no look-up and are left out.
    """
    p = both / max(rows, 1)
    one = np.diag(p)
    neither = 1 - one[:, None] - one[None] + p
    # Chance that two fingerprints agree in bits i and j, and in bit i alone.
    agree_both = p**2 + neither**2 + (one[:, None] - p) ** 2 + (one[None] - p) ** 2
    agree = np.clip(one**2 + (1 - one) ** 2, 1e-9, 1)
    spread = np.sqrt(np.clip(one * (1 - one), 1e-9, None))
    correlation = np.abs(p - np.outer(one, one)) / np.outer(spread, spread)

    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, min(distance + 1, BITS) + 1):
        groups = _correlated_groups(correlation, parts)
        costs = [_look_up_costs(g, agree, agree_both, correlation, rows, distance) for g in groups]
        # cheapest[s]: least cost of the parts so far whose thresholds sum to s, and these thresholds.
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (spent, chosen) in cheapest.items():
                for threshold, more in cost.items():
                    if spent + more < step.get(total + threshold, (np.inf, []))[0]:
                        step[total + threshold] = (spent + more, [*chosen, threshold])
            cheapest = step
        spent, chosen = cheapest.get(distance - parts + 1, (np.inf, []))
        if spent < best[0]:
            best = (spent, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0])
    return best[1]


def _correlated_groups(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into equal parts, each grown from its most correlated free bit."""
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        pool, size = sorted(free), round(len(free) / left)
        group = [pool[int(correlation[np.ix_(pool, pool)].sum(axis=1).argmax())]]
        free.discard(group[0])
        while len(group) < size:
            pool = sorted(free)
            group.append(pool[int(correlation[np.ix_(pool, group)].sum(axis=1).argmax())])
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _look_up_costs(
    group: list[int], agree: np.ndarray, agree_both: np.ndarray, correlation: np.ndarray, rows: int, distance: int
) -> dict[int, float]:
    """Expected cost of each threshold for one part, in compared pairs."""
    all_agree, seen = 1.0, []
    for bit in group:
        if seen:
            nearest = seen[int(correlation[bit, seen].argmax())]
            all_agree *= agree_both[bit, nearest] / agree[nearest]
        else:
            all_agree *= agree[bit]
        seen.append(bit)
    # Elementary symmetric sums of the odds to differ: chances of 0, 1, 2 differing bits.
    sums = np.zeros(distance + 1)
    sums[0] = 1.0
    for odds in (1 - agree[group]) / agree[group]:
        sums[1:] += odds * sums[:-1]
    keys = {0: 1, 1: 1 + len(group) / 2, 2: 1 + len(group)}
    return {-1: 0.0} | {
        t: rows * keys[t] * PAIRS_PER_ROW + rows**2 / 2 * all_agree * sums[: t + 1].sum()
        for t in range(min(distance, 2) + 1)
    }


def _keyed(prints: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """One row for each part value under which a fingerprint is looked up: ``(part, value, rep, fp)``.

    Two values that differ in one bit meet when the one with a 0 there also
    stands under the other's; for two bits, both stand under all values one bit away.
    """

    def keys(group: list[int], threshold: int) -> str:
        mask = sum(1 << b for b in group)
        own = f"fp & bigint('{mask - (mask >> (BITS - 1) << BITS)}')"
        if threshold == 0:
            return f"array({own})"
        bits = "array(" + ", ".join(f"shiftleft(1L, {b})" for b in group) + ")"
        if threshold == 1:
            bits = f"filter({bits}, b -> (fp & b) = 0)"
        return f"concat(array({own}), transform({bits}, b -> ({own}) ^ b))"

    tagged = ", ".join(f"transform({keys(*p)}, v -> struct({i} AS part, v AS value))" for i, p in enumerate(parts))
    return prints.selectExpr("rep", "fp", f"inline(concat({tagged}))")


def _linked(run: np.ndarray, prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join all fingerprints within ``distance`` in each run of equal keys.

    ``run`` numbers the runs, in order. Short runs give each close pair, long
    ones a star for each block of connected fingerprints.
    """
    a, b = [], []
    starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    lengths = np.diff(np.r_[starts, len(run)])
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for offset in range(1, min(SHORT_RUN, int(lengths.max(initial=1)))):
        near = (run[offset:] == run[:-offset]) & short[offset:]
        near &= np.bitwise_count(prints[offset:] ^ prints[:-offset]) <= distance
        a.append(ids[offset:][near])
        b.append(ids[:-offset][near])
    for start, length in zip(starts[lengths > SHORT_RUN], lengths[lengths > SHORT_RUN], strict=True):
        own, labels = prints[start : start + length], np.arange(length)
        for i in range(0, length, 512):
            rows, columns = np.nonzero(np.bitwise_count(own[i : i + 512, None] ^ own[None]) <= distance)
            labels = merge_labels(labels, rows + i, columns)
        a.append(ids[start : start + length])
        b.append(ids[start : start + length][labels])
    return a, b


def links(
    prints: DataFrame, distance: int = MAX_DISTANCE, parts: list[tuple[list[int], int]] | None = None
) -> DataFrame:
    """Edges ``(a, b)`` that connect all of ``prints(rep, fp)`` within ``distance`` bits.

    Every close pair ends up connected, if need be through others; not every
    pair has an edge of its own. ``fp`` must be unique and not null. ``parts``
    are bit numbers with their thresholds; :func:`plan_parts` finds them if not given.
    """
    parts = parts or plan_parts(bit_counts(prints), prints.count(), distance)
    keyed = stored(_keyed(prints, parts), "simhash-keys")
    # A value that very many fingerprints share is dealt over pieces; each pair of pieces meets once.
    crowded = (
        keyed.groupBy("part", "value").count().where(F.col("count") > BLOCK_ROWS)
        .select("part", "value", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("pieces"))
    )
    cells = max(1, -(-keyed.count() // CELL_ROWS))
    dealt = (
        keyed.join(crowded, ["part", "value"], "left")
        .withColumn("pieces", F.coalesce("pieces", F.lit(1)))
        .withColumn("own", F.expr("int(pmod(xxhash64(fp), pieces))"))
        .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
        .withColumn("run", F.expr("xxhash64(part, value, least(own, other), greatest(own, other))"))
        .select(F.expr(f"pmod(run, {cells})").alias("cell"), "run", "rep", "fp")
    )

    def compared(table: pa.Table) -> pa.Table:
        run = table.column("run").to_numpy()
        order = np.argsort(run, kind="stable")
        a, b = _linked(
            run[order], table.column("fp").to_numpy()[order].view(np.uint64), table.column("rep").to_numpy()[order], distance
        )
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
        return pa.table({"a": a[a != b], "b": b[a != b]})

    return dealt.groupBy("cell").applyInArrow(compared, "a long, b long").distinct()


def _grouped(documents: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``(doc_id, text_hash, fp, component, component_id)`` of every document, ``component`` being its group's smallest fingerprint."""
    prints = stored(with_fingerprints(documents, shingle_words), "fingerprints")
    # Exact copies collapse here, before any comparison. Ids may repeat or be missing, so fingerprints are what is linked.
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).withColumn("rep", F.col("fp")), "distinct-fingerprints")
    found = connected_components(links(distinct, distance))
    groups = stored(
        distinct.join(found, distinct.rep == found.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component")),
        "fingerprint-groups",
    )
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(names, "component").select("fp", "component", "component_id"), "named-groups")
    return prints.join(named, "fp")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group ``documents(doc_id, text)`` whose fingerprints are linked: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` is 16 hexadecimal digits and ``component_id`` the smallest
    ``doc_id`` that can be reached over links of at most ``distance`` bits.
    There is one row for each input row. A null text counts as empty, and
    texts without words share fingerprint 0. Rows without ``doc_id`` take part;
    their group is null if no member has an id. Other columns are ignored.
    """
    return _grouped(documents, shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``sf_dir``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def deduplicated(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``; all columns stay.

    A row without ``doc_id`` is kept only where its group has no id at all.
    """
    grouped = _grouped(documents, SHINGLE_WORDS, MAX_DISTANCE)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    kept = stored(grouped.groupBy("component").agg(first).select("first.doc_id", "first.text_hash"), "kept-documents")
    # The row travels as one struct, so that none of its names can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = rows.id.eqNullSafe(kept.doc_id) & (rows.hash == kept.text_hash)
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
