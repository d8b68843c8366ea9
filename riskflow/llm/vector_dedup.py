"""Near-duplicate vectors: products of 8-bit vectors with error bounds, full precision where the bounds leave a doubt.

Equal vectors are collapsed first. The others are cut into tiles, and every two tiles meet in one task. There the
vectors are scaled to length 1 and rounded to 8 bits; the length of what rounding took away is known for each vector,
which bounds the error of every product. Only pairs that may lie on either side of the threshold are computed again in
double precision. A meeting of tiles gives one row for each vector with links: how many, and where they lead.
"""

from __future__ import annotations

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.components import connected_components, stored
from riskflow.llm.vectors import finite, matrix, shuffle_partitions

THRESHOLD = 0.9
#: Most bytes of a tile's vectors as doubles, fewest vectors of a tile unless all are fewer, and products held at once.
TILE_BYTES, LEAST_ROWS, PRODUCTS = 1 << 26, 1 << 11, 1 << 21
#: Covers rounding of the products themselves, which is far smaller.
ROUNDING = 1e-6


class Links:
    """Links among n vectors by their places: groups that they form and the weight of each vector's partners."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.root, self.partners = weights, np.arange(len(weights)), np.zeros(len(weights))

    def add(self, a: np.ndarray, b: np.ndarray, both: bool) -> None:
        """Link a with b; unless `both`, b's partners are counted by another call."""
        self.partners += np.bincount(a, self.weights[b], len(self.root))
        if both:
            self.partners += np.bincount(b, self.weights[a], len(self.root))
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def eight_bits(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of length 1 in whole steps from -127 to 127, the size of each one's step, and the length of its error."""
    step = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / step[:, None])
    exact = np.float32 if 127 * 127 * unit.shape[1] <= 1 << 24 else np.float64
    return whole.astype(exact), step, np.linalg.norm(unit - whole * step[:, None], axis=1)


def link_tiles(members: pa.Table, threshold: float = THRESHOLD) -> pa.Table:
    """Links between two tiles, or within one: for each linked vector its number of links and its smallest reachable id."""
    members = members.sort_by("vec_id")
    ids, tile = members["vec_id"].to_numpy(), members["tile"].to_numpy()
    vectors = matrix(members["embedding"])
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    whole, step, error = eight_bits(unit)
    one, other = (np.flatnonzero(tile == members[side][0].as_py()) for side in ("low", "high"))
    within = members["low"][0] == members["high"][0]
    links = Links(members["copies"].to_numpy().astype(np.float64))
    if len(one) and len(other):
        right, scale, worst = whole[other].T, step[other].astype(whole.dtype), error[other].max()
        rows = max(1, PRODUCTS // len(other))
        for at in range(0, len(one), rows):
            some = one[at : at + rows]
            products = (whole[some] @ right) * scale
            least = (threshold - ROUNDING - error[some] - worst * (1 + error[some])) / step[some]
            i, j = np.nonzero(products >= least[:, None].astype(whole.dtype))
            a, b = some[i], other[j]
            about = products[i, j] * step[a] - threshold
            bound = error[a] + error[b] + error[a] * error[b] + ROUNDING
            sure, doubt = about >= bound, np.flatnonzero(np.abs(about) < bound)
            for k in range(0, len(doubt), rows):
                part = doubt[k : k + rows]
                sure[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]]) >= threshold
            sure &= a != b
            links.add(a[sure], b[sure], both=not within)
    linked = links.partners > 0
    return pa.table({"vec_id": ids[linked], "links": links.partners[linked].astype(np.int64), "least": ids[links.root[linked]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: vec_id, n_links (others within the threshold), component_id (smallest vec_id that links lead to), kept.

    `vectors` has vec_id and embedding. Two vectors are linked if their cosine is `threshold` or more, which must be above
    0. Null and zero vectors and those with null or non-finite components are linked with nothing, nor are rows without
    vec_id, which have no component and are kept. Shorter vectors count as ending in zeros. Repeated rows are copies of
    each other; an empty table gives an empty table.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.col("vec_id").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0)
    distinct = stored(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    # as few tiles as fit in memory and keep every core busy: a vector is sent to as many tasks as there are tiles
    tiles = max(1, ceil(n * 8 * (width or 0) / TILE_BYTES), min(ceil(n / LEAST_ROWS), isqrt(2 * shuffle_partitions(vectors))))
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int")
    met = distinct.select("*", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
    pairs = met.select("vec_id", "copies", "embedding", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    found = stored(pairs.groupBy("low", "high").applyInArrow(lambda members: link_tiles(members, threshold), "vec_id long, links long, least long"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    whole = rows.withColumn("embedding", F.when(usable, F.col("embedding"))).join(stored(groups), "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return whole.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )
