"""The most similar names, by the two-character sequences that they share.

The similarity of two names is the number of distinct sequences found in both,
divided by the number found in either. An index from sequences to names finds the
best matches exactly without comparing all pairs: a first look at a name's rarest
sequences gives a similarity that the best match reaches at least. A name that
reaches it is of similar size and shares one of the rarest sequences, fewer of
them the higher the similarity. So common sequences are hardly ever looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rarest sequences of a name that the first look uses.
FIRST_LOOK = 2


def sequences(name: str) -> Column:
    """Distinct two-character sequences of a name in lower case without white space."""
    text = F.regexp_replace(F.lower(name), r"(?U)\s+", "")
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1)))
    return F.when(F.length(text) > 1, F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(2))))).otherwise(
        F.array().cast("array<string>")
    )


def _similarity(found: DataFrame) -> DataFrame:
    shared = F.size(F.array_intersect("own", "others"))
    score = shared / (F.size("own") + F.size("others") - shared)
    return found.select("name", "other", score.alias("score"))


def best_matches(names: DataFrame, others: DataFrame) -> DataFrame:
    """All best matches of each of the ``names(name)`` among ``others(name)``: ``(name, other, score)``.

    Names without a match above 0 are left out. Repeated names count once.
    """
    own = names.select("name").distinct().select("name", sequences("name").alias("own")).where(F.size("own") > 0)
    index = others.select(F.col("name").alias("other")).distinct().select("other", sequences("other").alias("others"))
    postings = index.select("other", F.size("others").alias("size"), F.explode("others").alias("sequence"))
    frequency = postings.groupBy("sequence").agg(F.count(F.lit(1)).alias("frequency"))
    # One window for each name: its sequences that occur among the others, rarest first.
    rank = F.row_number().over(Window.partitionBy("name").orderBy("frequency", "sequence"))
    looked_up = own.select("name", F.size("own").alias("own_size"), F.explode("own").alias("sequence")).join(frequency, "sequence").select(
        "name", "own_size", "sequence", rank.alias("rank")
    )

    def scored(lookups: DataFrame) -> DataFrame:
        pairs = lookups.join(postings, "sequence")
        if "least" in lookups.columns:
            pairs = pairs.where((F.col("size") >= F.col("least") * F.col("own_size")) & (F.col("size") * F.col("least") <= F.col("own_size")))
        return _similarity(pairs.select("name", "other").distinct().join(own, "name").join(index, "other"))

    first = scored(looked_up.where(F.col("rank") <= FIRST_LOOK)).groupBy("name").agg(F.max("score").alias("score"))
    # A little less than found, so that rounding leaves out no equal match.
    bound = first.select("name", (F.col("score") * (1 - 1e-9)).alias("least"))
    # A match shares at least `least * own_size` sequences, so it holds one of these, even if all that no name has were among its own.
    needed = F.col("own_size") - F.ceil(F.col("least") * F.col("own_size")) + 1
    found = scored(looked_up.join(bound, "name").where(F.col("rank") <= needed))
    best = found.groupBy("name").agg(F.max("score").alias("score"))
    return found.join(best, ["name", "score"]).select("name", "other", "score")
