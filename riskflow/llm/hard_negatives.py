"""Hard negatives of anchor vectors, from exact integer scores.

Scores come from matrix products of the vectors' remainders modulo a few small primes. Each product is small enough to
be exact in single precision, the fastest arithmetic that matrix libraries have; the Chinese remainder theorem joins
them to the exact score. Anchors and rows are cut into blocks, and every block of anchors meets every block of rows
twice: first for the best positives of each anchor, then for the negatives whose scores lie in the window under each
positive. A meeting passes on a few rows for each anchor, never its scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.components import stored
from riskflow.llm.vectors import finite, matrix, shuffle_partitions

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Scores of a window, in percent of the positive's score.
LOWEST, HIGHEST = 80, 100
#: Most and fewest rows of a block, unless all rows are fewer; anchors of a block; scores held at once.
MOST_ROWS, LEAST_ROWS, ANCHORS, SCORES = 1 << 16, 1 << 10, 1 << 13, 1 << 21
#: Components multiplied at once, and the largest whole number up to which single precision has no gaps.
COMPONENTS, EXACT = 1024, 1 << 24


def primes_for(width: int, largest: int) -> list[int]:
    """Primes whose remainders give exact sums of `width` products in single precision, enough for scores up to `largest`."""
    prime, size, found = 2 * isqrt(EXACT // max(1, min(width, COMPONENTS))) + 1, 1, []
    while size <= 2 * largest + 1:
        if all(prime % k for k in range(2, isqrt(prime) + 1)):
            found.append(prime)
            size *= prime
        prime -= 1
    return found


def remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -prime / 2 and prime / 2 of whole numbers."""
    left = np.remainder(values, prime)
    return (left - prime * (left > prime // 2)).astype(np.float32)


def inner_products(anchors: np.ndarray, rows: np.ndarray, primes: list[int]) -> Iterator[np.ndarray]:
    """For each anchor its exact inner products with all rows; both are matrices of whole numbers."""
    width = min(anchors.shape[1], rows.shape[1])
    pieces = [slice(k, min(k + COMPONENTS, width)) for k in range(0, width, COMPONENTS)]
    sides = [(prime, remainders(anchors[:, :width], prime), remainders(rows[:, :width], prime).T) for prime in primes]
    step = max(1, SCORES // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        total, size = np.zeros((min(step, len(anchors) - at), len(rows)), np.int64), 1
        for prime, left, right in sides:
            found = sum(((left[at : at + step, k] @ right[k]).astype(np.int64) for k in pieces), np.zeros(total.shape, np.int64))
            total += (found - total) % prime * pow(size, -1, prime) % prime * size
            size *= prime
        total[total > size // 2] -= size
        yield from total


def best(scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The `count` places with the highest scores; of equal scores the first."""
    found = scores[places]
    if len(places) > count:
        places = places[found >= np.partition(found, -count)[-count]]
    return places[np.argsort(-scores[places], kind="stable")][:count]


def one_per_id(rows: pa.Table) -> pa.Table:
    """The rows by id, without those whose id came before."""
    rows = rows.sort_by([(name, "ascending") for name in ("vec_id", "label", "digest")])
    ids = rows["vec_id"].to_numpy()
    return rows.filter(pa.array(np.append(True, ids[1:] != ids[:-1])[: len(ids)]))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, lowest: int = LOWEST, highest: int = HIGHEST, scale: int = SCALE
) -> DataFrame:
    """For each anchor and each of its best positives, the highest scores of other labels that are not above the positive's.

    `vectors` has vec_id, embedding and label. A score is the inner product of two vectors whose components were
    multiplied by `scale` and rounded down. An anchor's positives are its `positives` best rows of the same label, other
    than itself; negatives have another label and between `lowest` and `highest` percent of the positive's score. Of
    equal scores the smaller vec_id comes first. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; pairs without any negative have no row.

    Rows without vec_id or label take no part, nor do null vectors and those with null or non-finite components.
    Shorter vectors count as ending in zeros. Of rows with the same vec_id one counts. An empty table gives an empty
    table. Scores that may not fit in a long raise a ValueError.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long"), "label", vector.alias("vector"), F.xxhash64(vector).alias("digest"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale).cast("double"), F.lit(2.0)))
    n, n_anchors, largest, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(square), F.max(F.size("vector"))).first()
    if (largest or 0) >= 2**61:
        raise ValueError("the scores of these vectors may not fit in a long; use a smaller scale")
    primes = primes_for(width or 1, ceil(largest or 0))
    groups = max(1, ceil(n_anchors / ANCHORS))
    blocks = max(1, ceil(n / MOST_ROWS), min(ceil(n / LEAST_ROWS), ceil(shuffle_partitions(vectors) / groups)))

    def numbered(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    dealt = rows.drop("is_anchor").select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), numbered(groups, "group"))

    def meet(anchors: DataFrame, choose, schema: str) -> DataFrame:
        """What `choose` takes for an anchor from a block of rows, over all anchors and blocks."""
        fresh = [F.col(c).alias(c) for c in anchors.columns]  # so that Spark tells the two sides apart
        spread = anchors.select(*fresh, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), numbered(blocks, "block"))

        def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if len(anchors) and len(rows):
                anchors, rows = one_per_id(anchors), one_per_id(rows)
                whole = [np.floor(matrix(side["vector"]) * scale) for side in (anchors, rows)]
                found = list(choose(anchors, rows, *whole))
            return pa.Table.from_pylist(found, pa.schema([(name, pa.int64()) for name in schema.replace(" long", "").split(", ")]))

        return spread.groupBy("group", "block").cogroup(dealt.groupBy("group", "block")).applyInArrow(compare, schema)

    def positives_of(anchors: pa.Table, rows: pa.Table, left: np.ndarray, right: np.ndarray) -> Iterator[dict]:
        ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        labels, own = (np.asarray(side["label"].to_pylist(), object) for side in (rows, anchors))
        for label in set(own) & set(labels):
            mine, same = np.flatnonzero(own == label), np.flatnonzero(labels == label)
            for anchor, scores in zip(anchor_ids[mine], inner_products(left[mine], right[same], primes)):
                for k in best(scores, np.flatnonzero(ids[same] != anchor), positives):
                    yield {"anchor_id": anchor, "positive_id": ids[same[k]], "positive_score": scores[k]}

    def negatives_of(anchors: pa.Table, rows: pa.Table, left: np.ndarray, right: np.ndarray) -> Iterator[dict]:
        ids, labels = rows["vec_id"].to_numpy(), np.asarray(rows["label"].to_pylist(), object)
        codes = {label: labels != label for label in set(anchors["label"].to_pylist())}
        for anchor, label, found, scores in zip(*(anchors[c].to_pylist() for c in ("vec_id", "label", "positives")), inner_products(left, right, primes)):
            for positive in found:
                score = positive["positive_score"]
                window = (scores >= -(-lowest * score // 100)) & (scores <= highest * score // 100) & codes[label]
                for k in best(scores, np.flatnonzero(window), negatives):
                    yield {"anchor_id": anchor, **positive, "negative_id": ids[k], "negative_score": scores[k]}

    def first(found: DataFrame, keys: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = rows.where("is_anchor").drop("is_anchor")
    near = stored(first(meet(anchors, positives_of, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive", positives).drop("rank"))
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(lists, "vec_id"), negatives_of, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = first(found, ["anchor_id", "positive_id"], "negative", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
