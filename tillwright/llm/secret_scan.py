"""Secrets in texts, searched for once in each content by each rule version.

Every version of every path is addressed by the hash of its content. A ledger
keeps which contents have been scanned with which version of each rule, and
what was found. A run scans only the pairs that the ledger lacks, and joins the
findings back to all paths that hold the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.storage import shared_path, stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with any change, and known contents are scanned again.
    Texts without ``literal``, which each match must hold, are passed over.
    """

    kind: str
    version: int
    pattern: str
    literal: str = ""
    group: int = 0
    least: int = 1


# A private key from its BEGIN line to its END line. Without an END line, or with one very far away, the key ends
# with its base64 text: header fields, long runs of base64, and one shorter run after them or at the end of the text.
_GAP = r"(?:\\[nrt]|[^A-Za-z0-9+/=\\-]){1,80}+"
_KEY_END = r"-----END [A-Z ]{0,20}PRIVATE KEY-----"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    rf"(?:(?!-----)[\s\S]){{0,32768}}+{_KEY_END}"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{24,}}+)++(?:{_GAP}[A-Za-z0-9+/=]++)?+(?:{_GAP}{_KEY_END})?+|{_GAP}[A-Za-z0-9+/=]++\s*+\z)?+"
    r")?+"
)

RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", literal="AKIA"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 2, _PRIVATE_KEY, literal="PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", literal=".eyJ"),
)
# Kinds that the counts and the digest of `document_secrets` cover.
BASE_KINDS = ("assign", "access", "hex")

SCANS = "blob string, kind string, version int"
FINDINGS = "blob string, kind string, version int, start long, end long"
# Up to so many contents to scan are named to all executors; for more, texts and names are shuffled.
BROADCAST_BLOBS = 10_000
# The same for contents whose secrets are to be masked.
BROADCAST_HITS = 50_000


def _matches(rule: Rule) -> Column:
    """Lengths of the text before each match and of the match; the rest of the text comes last, with no match."""
    pattern = F.lit(rule.pattern)
    pieces = F.zip_with(
        F.split("text", rule.pattern, -1),
        F.regexp_extract_all("text", pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("valid"),
        ),
    )
    due = F.array_contains("kinds", rule.kind) & F.contains("text", F.lit(rule.literal)) & F.col("text").rlike(rule.pattern)
    return F.when(due, pieces)


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings in ``texts(blob, text, kinds)`` for the rules named in ``kinds``; positions count characters from 0."""
    by_rule = [F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _matches(r).alias("pieces")) for r in rules]
    pieces = (
        texts.select("blob", F.inline(F.array(*by_rule)))
        .select("blob", "kind", "version", F.posexplode("pieces").alias("n", "piece"))
        .where("piece.length IS NOT NULL")
        .select("blob", "kind", "version", "n", "piece.*")
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "kind").orderBy("n"))
    return pieces.withColumn("end", end).where("valid").select(
        "blob", "kind", "version", (F.col("end") - F.col("length")).alias("start"), "end"
    )


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``versions(path, text)`` with the ledger in folder ``ledger``: ``(path, blob, spans)``.

    There is one row for each input row; ``blob`` is the SHA-256 of its text and
    ``spans`` an array of ``(start, rank, kind, end)`` in order of start and
    rule, empty if nothing was found. A null text counts as empty. Other columns
    are ignored. A ledger that does not exist yet is created. A run that breaks
    off leaves at most findings without their scan, which the next run finds
    again; equal findings count once.
    """
    spark = versions.sparkSession
    for table, schema in (("scans", SCANS), ("findings", FINDINGS)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{ledger}/{table}")
    sources = versions.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        "path", "text", F.sha2("text", 256).alias("blob"), F.coalesce(F.col("path").cast("string"), F.lit("")).alias("key")
    )

    current = spark.createDataFrame([(r.kind, r.version, i) for i, r in enumerate(rules)], "kind string, version int, rank int")
    scanned = (
        spark.read.schema(SCANS).parquet(f"{ledger}/scans").join(F.broadcast(current), ["kind", "version"])
        .groupBy("blob").agg(F.collect_set("kind").alias("done"))
    )
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    # One path stands for each content.
    due = stored(
        sources.groupBy("blob").agg(F.min("key").alias("key")).join(scanned, "blob", "left")
        .select("blob", "key", F.array_except(kinds, F.coalesce("done", F.array().cast("array<string>"))).alias("kinds"))
        .where("size(kinds) > 0"),
        "contents-to-scan",
    )
    hinted = F.broadcast(due) if due.count() <= BROADCAST_BLOBS else due.hint("shuffle_hash")
    found = _scan(sources.select("blob", "key", "text").join(hinted, ["blob", "key"]), rules)
    found.write.mode("append").parquet(f"{ledger}/findings")
    due.select("blob", F.explode("kinds").alias("kind")).join(F.broadcast(current), "kind").select(
        "blob", "kind", "version"
    ).write.mode("append").parquet(f"{ledger}/scans")

    spans = (
        spark.read.schema(FINDINGS).parquet(f"{ledger}/findings").join(F.broadcast(current), ["kind", "version"])
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return sources.select("path", "blob").join(spans, "blob", "left").select("path", "blob", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans, blob)``.

    ``spans`` lists ``kind:start:end``, comma-joined; ``base_sha256`` is the
    SHA-256 of the same list without the kinds that have no count.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(documents, shared_path(spark, "secret-ledger"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{k}'))) AS n_{k}") for k in BASE_KINDS]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"), "blob"
    )


def masked(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mask``, and ``n_chars`` as it then is.

    All rows and columns stay; overlapping secrets get one mask.
    """
    ledger = shared_path(documents.sparkSession, "secret-ledger")
    found = scan_versions(documents.select(F.lit(0).alias("path"), "text"), ledger)
    hits = stored(found.where("size(spans) > 0").select("blob", "spans").distinct(), "secret-spans")
    # Copies `text` up to each span that reaches past the ones before it.
    cut = F.expr(f"""
        aggregate(spans, struct('' AS done, 0L AS at),
            (acc, s) -> struct(
                CASE WHEN s.start >= acc.at THEN concat(acc.done, substring(text, int(acc.at + 1), int(s.start - acc.at)), '{mask}')
                     ELSE acc.done END AS done,
                greatest(acc.at, s.end) AS at),
            acc -> concat(acc.done, substring(text, int(acc.at + 1))))""")
    # The row travels as one struct, so that none of its names can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col("text"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    new = rows.join(F.broadcast(hits) if hits.count() <= BROADCAST_HITS else hits, "blob", "left").select(
        "row", F.col("spans").isNotNull().alias("hit"), F.when(F.col("spans").isNotNull(), cut).otherwise(F.col("text")).alias("text")
    )
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("hit"), F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return new.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
