"""Mix sources to target weights under a token budget.

Sources form a tree, such as domain, language, source. The budget runs down the
tree by weight. A node that cannot use its part, even when its documents are
repeated up to the epoch limit, leaves the rest to its siblings; only what
these cannot use either goes to the siblings of their parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.storage import stored

SEED = 17
MAX_EPOCHS = 2
# Weight of a node that has none given: its tokens to this power, which lifts small sources.
SIZE_POWER = 0.7
# Documents of a source that are put in order at once.
BUCKET_DOCUMENTS = 10_000

# A line of three or more cells, none of them as long as a paragraph; and any line that is not blank.
TABLE_ROW = r"(?md)^(?:[^|\n]{0,200}+\|){2,}+[^|\n]{0,200}+$"
FULL_LINE = r"\S[^\n]*+"
# Kinds of text that the documents' mix tells apart, with their weights.
DOMAIN_WEIGHTS = {("prose",): 0.9, ("tables",): 0.1}


def budgets(leaves: DataFrame, weights: Mapping[Sequence[str], float], tokens: int, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Token budget of each of ``leaves(path, tokens)``, ``path`` being an array of names from the root: adds ``budget``.

    ``weights`` maps paths of nodes at any level to weights, which count
    relative to their siblings.
    """
    spark = leaves.sparkSession
    depth = leaves.select(F.max(F.size("path"))).first()[0] or 0
    given = F.broadcast(spark.createDataFrame([(list(k), float(v)) for k, v in weights.items()], "node array<string>, given double"))
    granted = spark.createDataFrame([([], float(tokens))], "parent array<string>, budget double")
    for level in range(1, depth + 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, level).alias("node"))
            .agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
            .withColumn("parent", F.slice("node", 1, level - 1))
            .join(given, "node", "left")
            .withColumn("weight", F.coalesce("given", F.pow("room", F.lit(SIZE_POWER))))
            .join(granted, "parent")
            .withColumn("ratio", F.expr("if(weight > 0, room / weight, double('Infinity'))"))
        )
        # In order of room by weight, a node is filled if its fair part of what is left exceeds its room.
        order = Window.partitionBy("parent").orderBy("ratio", "node")
        used = F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        rate = F.expr("if(left > 0, (budget - coalesce(used, 0)) / left, 0)")
        shared = nodes.withColumns({"used": used, "left": left}).withColumn("rate", rate)
        first_open = F.min(F.when(F.col("ratio") > F.col("rate"), F.struct("ratio", "node", "rate"))).over(Window.partitionBy("parent"))
        granted = shared.withColumn("open", first_open).select(
            F.col("node").alias("parent"),
            F.expr("if(open IS NULL, room, least(room, weight * open.rate))").alias("budget"),
        )
        granted = stored(granted, "budgets")
    return leaves.join(granted.withColumnRenamed("parent", "path"), "path")


def mix(
    documents: DataFrame,
    path: Column,
    key: Column,
    tokens: Column,
    weights: Mapping[Sequence[str], float],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Select documents so that their tokens follow the weights: ``(row, path, tokens, epoch)``.

    ``row`` holds the input row. ``path`` gives its source as an array of names
    (nulls count as empty names), ``tokens`` its length. ``budget`` defaults to
    the tokens of all documents. A source whose budget covers all its documents
    ``n`` times has each of them in epochs 0 to n - 1; the rest of the budget
    goes to the first ones in a seeded order of ``key`` that differs from epoch
    to epoch. The document that crosses the budget is the last. Documents with
    equal keys are taken or left together.
    """
    names = F.transform(path, lambda x: F.coalesce(x.cast("string"), F.lit("")))
    rows = documents.select(F.struct("*").alias("row"), names.alias("path"), key.alias("key"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"))
    slim = stored(rows.select("path", "key", "tokens"), "mix-sizes")
    leaves = stored(slim.groupBy("path").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), "mix-sources")
    budget = budget if budget is not None else leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = stored(
        budgets(leaves, weights, budget, max_epochs).select(
            "path",
            F.expr("if(tokens > 0, int(floor(budget / tokens)), 0)").alias("epochs"),
            F.expr("if(tokens > 0, budget - tokens * floor(budget / tokens), 0)").alias("rest"),
            F.expr(f"greatest(0, int(ceil(log2(n / {BUCKET_DOCUMENTS}))))").alias("bits"),
        ),
        "mix-plan",
    )
    place = F.xxhash64(F.lit(seed), "epochs", "key")

    # Whole buckets of the order first, then single documents in the bucket where the budget ends.
    bucket = F.expr("if(bits = 0, 0L, shiftright(place, 64 - bits))")
    placed = slim.join(plan.where("rest > 0"), "path").withColumn("place", place).withColumn("bucket", bucket)
    start = lambda by, part: F.coalesce(F.sum("tokens").over(Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets = (
        placed.groupBy("path", "rest", "bucket").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", start("bucket", ["path"]))
        .where("before < rest")
    )
    ends = buckets.groupBy("path").agg(F.max_by("bucket", "bucket").alias("bucket"), F.max("before").alias("before"))
    cuts = (
        placed.join(ends, ["path", "bucket"]).groupBy("path", "rest", "before", "place").agg(F.sum("tokens").alias("tokens"))
        .where(F.col("before").isNotNull())
        .withColumn("offset", F.col("before") + start("place", ["path"]))
        .where("offset < rest").groupBy("path").agg(F.max("place").alias("cut"))
    )
    plan = stored(plan.join(cuts, "path", "left").select("path", "epochs", "cut"), "mix-cuts")
    times = F.col("epochs") + F.when(place <= F.col("cut"), 1).otherwise(0)
    return (
        rows.join(plan, "path").withColumn("times", times).where("times > 0")
        .select("row", "path", "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"))
    )


def domain(text: str) -> Column:
    """``tables`` for a text column whose lines are table rows for the better part, else ``prose``; a few menus or titles with bars do not count."""
    table = F.regexp_count(text, F.lit(TABLE_ROW)) * 2 >= F.regexp_count(text, F.lit(FULL_LINE))
    return F.when(F.contains(text, F.lit("|")) & table, "tables").otherwise("prose")


def _mixed(documents: DataFrame) -> DataFrame:
    words = F.regexp_count("text", F.lit(r"\S+"))
    return mix(documents, F.array(domain("text"), "lang", "source"), F.col("doc_id"), words, DOMAIN_WEIGHTS)


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents' mix by domain, language and source, with a budget of all their words.

    Returns ``(doc_id, domain, lang, source, tokens, epoch)``, one row for each time a document is used.
    """
    return _mixed(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "row.doc_id", F.col("path")[0].alias("domain"), "row.lang", "row.source", "tokens", "epoch"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix uses them: each as often as it has epochs, with the same columns."""
    return _mixed(documents).select("row.*")
