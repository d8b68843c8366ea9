"""Mixing sources to target weights by temperature, as budgeted permutations of blocks of documents.

The token share of each source is raised to one exponent for all sources and normalised. The exponent is bisected
until the weights meet a target entropy or a limit on how often a source is repeated. Each source then spends its part
of the token budget on its blocks of documents, in a new order for every pass. Everything is built from DataFrame
functions; only sums over sources reach the driver.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.components import stored

MAX_REPEATS = 1.25
#: Least number of blocks of each source, and mean rows of a block if one source held all documents. A block is the most
#: that one task sorts.
BLOCKS, BLOCK_ROWS = 1024, 100_000
#: Exponents tried in one pass over the sources, and passes; together they fix the exponent to 1 / 16**6.
TRIES, PASSES = 16, 6


def word_count(text: str = "text") -> Column:
    """Words as a measure of tokens; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def exponent(sources: DataFrame, budget_share: float, max_repeats: float, target_entropy: float | None) -> tuple[float, float]:
    """The exponent, with the sum of all powers: the lowest that keeps repeats in bounds or entropy at its target.

    sources has a column share. Entropy (in nats) and repeats both fall as the exponent grows from 0 to 1. If even 1
    breaks the limit, the shares stay as they are.
    """
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tries = [low + (high - low) * i / TRIES for i in range(TRIES + 1)]
        power = [F.pow("share", F.lit(t)) for t in tries]
        sums = sources.agg(
            F.array(*(F.sum(p) for p in power)).alias("total"),
            F.array(*(F.sum(p * F.log("share")) for p in power)).alias("logs"),
            F.min("share").alias("least"),
        ).first()
        fits = [
            sums.least ** (t - 1) / z * budget_share <= max_repeats and (target_entropy is None or log(z) - t * s / z <= target_entropy)
            for t, z, s in zip(tries, sums.total, sums.logs)
        ]
        first = next((i for i, fit in enumerate(fits) if fit), TRIES)
        if first == 0:
            return tries[0], sums.total[0]
        low, high, total = tries[first - 1], tries[first], sums.total[first]
    return high, total


def mix_sources(
    docs: DataFrame,
    tokens: Column | None = None,
    budget: int | None = None,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row for each use of a document: document (a struct of all input columns), source, n_tokens, weight, epoch,
    block and place.

    Sources share `budget` tokens (default: as many as there are) by their weights. These are as even as `max_repeats`
    allows, the most passes over any source, or less even if `target_entropy` is given and lower. epoch counts the passes over a
    source, place in (0, 1] orders the whole mixture so that every stretch of it has the target weights. A source stops
    at the document that crosses its budget, and takes it if at least half of it is paid for or if it is the first. So no
    source vanishes, and one that gives several documents misses its budget by half a document at most. Documents without tokens are never used; a null source
    is a source of its own; repeated rows are documents of their own; an empty table gives an empty table.
    """
    parts = max(BLOCKS, -(-docs.count() // BLOCK_ROWS))
    columns = F.struct(*(docs[c] for c in docs.columns)).alias("document")
    source = docs["source"].cast("string")
    # a prefix keeps a null source apart from every name
    name = F.coalesce(F.concat(F.lit("="), source), F.lit(""))
    order = F.xxhash64(F.lit(seed), docs["doc_id"])
    rows = docs.select(columns, source.alias("source"), name.alias("name"), (word_count() if tokens is None else tokens).alias("n_tokens"), order.alias("order"))
    rows = rows.where("n_tokens > 0").withColumn("block", F.pmod(F.xxhash64("order"), F.lit(parts)))
    blocks = stored(rows.groupBy("name", "block").agg(F.sum("n_tokens").alias("size")))
    whole = blocks.agg(F.sum("size")).first()[0] or 1
    budget = whole if budget is None else budget
    sources = stored(blocks.groupBy("name").agg(F.sum("size").alias("held")).withColumn("share", F.col("held") / whole))
    if sources.isEmpty():
        power, total = 1.0, 1.0
    else:
        power, total = exponent(sources, budget / whole, max_repeats, target_entropy)
    weights = sources.withColumn("weight", F.pow("share", F.lit(power)) / total).withColumn("quota", F.col("weight") * budget)
    last = F.greatest(F.lit(0), F.ceil(F.col("quota") / F.col("held")) - 1)
    passes = blocks.join(weights, "name").withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))))
    shuffled = Window.partitionBy("name", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.col("epoch") * F.col("held") + F.sum("size").over(shuffled) - F.col("size")
    plan = stored(passes.select("name", "block", "epoch", "weight", "quota", before.alias("before")).where("before < quota"))
    inside = Window.partitionBy("name", "block").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("n_tokens").over(inside)).join(plan, ["name", "block"])
    spent = F.col("before") + F.col("upto")
    paid = (spent - F.col("n_tokens") / 2 <= F.col("quota")) | (spent == F.col("n_tokens"))
    place = F.least(F.lit(1.0), spent / F.col("quota"))
    return placed.where(paid).select("document", "source", "n_tokens", "weight", "epoch", "block", place.alias("place"))
