"""Near-duplicate documents: SuperMinHash signatures, banding, exact comparison of full shingle sets, union-find.

Texts with the same set of shingles are collapsed first. Documents that share a band of their signatures meet in the
family of that band's pivot, its best connected document. Families are cut into blocks of bounded size. Within a block
all sets are compared at once by a matrix product, so that no table of pairs is ever made; a union-find passes on one
link per document. In a family of several blocks, the documents that their block could not join to the pivot visit the
other blocks, so that no link is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import Powers, mix, text_blocks
from riskflow.llm.components import connected_components, stored
from riskflow.llm.shingles import shingle_sets, superminhash

WORDS = 5
PERCENT = 75
#: 51 bands of 5 rows miss a pair of similarity 0.75 once in a million.
BANDS, ROWS = 51, 5
BLOCK_DOCS, BLOCK_SHINGLES = 1024, 1 << 20
COLUMNS = 4096


def sketches(docs: DataFrame, words: int = WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """For each document the size of its shingle set, two order-free digests of the set and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            hashes, owner = shingle_sets(block, powers, words)
            ranks = superminhash(hashes, owner, block.docs, bands * rows).reshape(-1, rows)
            keys = np.tile(np.arange(bands, dtype=np.uint64), block.docs)
            for row in range(rows):
                keys = mix(keys + ranks[:, row])
            sizes = np.bincount(owner, minlength=block.docs)
            digests = [np.zeros(block.docs, np.uint64) for _ in range(2)]
            for seed, digest in enumerate(digests):
                np.add.at(digest, owner, mix(hashes ^ np.uint64(seed + 1)))
            offsets = pa.array(np.arange(block.docs + 1, dtype=np.int32) * bands)
            columns = [pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digests), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64)))]
            yield pa.RecordBatch.from_arrays([block.rows.column(0), *columns], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def families(representatives: DataFrame) -> DataFrame:
    """(pivot, doc_id, n_shingles): for every band key that documents share, its pivot with each of the documents."""
    banded = representatives.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "band"))
    weight = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    pivots = members.join(weight, "doc_id").groupBy("band").agg(F.max(F.struct("weight", "doc_id")).alias("best"))
    return members.join(pivots, "band").select(F.col("best.doc_id").alias("pivot"), "doc_id", "n_shingles").distinct()


def with_shingles(docs: DataFrame, places: DataFrame, words: int) -> DataFrame:
    """(pivot, block, doc_id, shingles) for places (doc_id, places: array of pivot and block)."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            hashes, owner = shingle_sets(block, powers, words)
            edges = np.searchsorted(owner, np.arange(block.docs + 1))
            for i, (doc_id, spots) in enumerate(zip(block.rows.column(0).to_pylist(), block.rows.column(2).to_pylist())):
                values = pa.array(hashes[edges[i] : edges[i + 1]].view(np.int64))
                for at in range(0, len(spots), 64):
                    some = spots[at : at + 64]
                    offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * len(values))
                    lists = pa.ListArray.from_arrays(offsets, pa.concat_arrays([values] * len(some)))
                    columns = [pa.array([s[k] for s in some], pa.int64()) for k in ("pivot", "block")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([doc_id] * len(some), pa.int64()), lists], ["pivot", "block", "doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(places, "doc_id").mapInArrow(fill, "pivot long, block long, doc_id long, shingles array<long>")


def common(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sizes of all intersections of n sets, given as values with their owners."""
    order = np.argsort(values)
    ranked = values[order]
    heads = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    counts = np.diff(np.append(heads, len(ranked)))
    column = np.repeat(np.cumsum(counts > 1) - 1, counts)
    shared = np.repeat(counts > 1, counts)
    column, row = column[shared], owner[order][shared]
    sizes = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((n, min(COLUMNS, int(column[b - 1]) - first + 1)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        sizes += part @ part.T
    return sizes


def compare_block(members: pa.Table, percent: int = PERCENT) -> pa.Table:
    """Each document of a block with the smallest document that links join it to, and whether the pivot is joined too."""
    members = members.combine_chunks()
    ids, pivot = members["doc_id"].to_numpy(), members["pivot"][0].as_py()
    lists = members["shingles"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    both = common(lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes), len(ids))
    root = np.arange(len(ids))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i in range(len(ids)):
        union = sizes[i] + sizes[:i] - both[i, :i]
        for j in np.unique(root[:i][100 * both[i, :i] >= percent * union]):
            a, b = find(i), find(int(j))
            if a != b:
                root[max(a, b)] = min(a, b)
    group = np.array([find(i) for i in range(len(ids))], np.int64)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    joined = np.isin(group, group[ids == pivot])
    same = pa.array(np.full(len(ids), pivot))
    return pa.table({"pivot": same, "doc_id": pa.array(ids), "least": pa.array(least[group]), "joined": pa.array(joined)})


def linked(docs: DataFrame, family: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of the families whose sets are similar enough."""
    sums = family.groupBy("pivot").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("members") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES)).alias("blocks")
    family = stored(family.join(sums.select("pivot", parts), "pivot"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    spots = family.withColumn("block", F.explode(F.when(F.col("doc_id") == F.col("pivot"), everywhere).otherwise(F.array(own))))

    def compared(spots: DataFrame) -> DataFrame:
        places = spots.groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "block")).alias("places"))
        schema = "pivot long, doc_id long, least long, joined boolean"
        blocks = with_shingles(docs, places, words).groupBy("pivot", "block")
        return stored(blocks.applyInArrow(lambda members: compare_block(members, percent), schema))

    found = compared(spots)
    links = found.select(F.col("doc_id").alias("a"), F.col("least").alias("b")).where("a != b")
    split = family.where("blocks > 1")
    left = stored(found.where("not joined").join(split, ["pivot", "doc_id"]).select("pivot", "doc_id", "blocks"))
    if left.isEmpty():
        return links
    # visitors travel in groups of bounded size; each group meets each other block once
    groups = left.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("groups"))
    hosts = split.join(groups, "pivot").select("pivot", "doc_id", own.alias("host"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("group"), "groups")
    visitors = left.join(groups, "pivot").select("pivot", "doc_id", F.explode(everywhere).alias("host"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "groups").alias("group"), "groups")
    meetings = hosts.unionAll(visitors).select("pivot", "doc_id", (F.col("host") * F.col("groups") + F.col("group")).alias("block")).distinct()
    return links.unionAll(compared(meetings).select(F.col("doc_id").alias("a"), F.col("least").alias("b")).where("a != b"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id that links lead to), kept.

    Two documents are linked if their sets of distinct `words`-word shingles, A to Z in lower case, have a Jaccard
    similarity of `percent` or more. A text with fewer words has its whole sequence as one shingle. Null, empty and
    blank texts have no shingles and are linked with nothing. Rows without a doc_id are compared with nothing, have no
    component and are kept. Repeated rows are copies of each other; an empty table gives an empty table.
    """
    sketched = stored(sketches(docs, words))
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    copies = ["set_a", "set_b", "n_shingles"]
    representatives = stored(filled.groupBy(*copies).agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    components = connected_components(linked(docs, families(representatives), words, percent))
    grouped = representatives.join(components, F.col("doc_id") == F.col("node"), "left")
    grouped = stored(grouped.select(*copies, F.coalesce("component", "doc_id").alias("component")))
    found = sketched.drop("bands").join(grouped, copies, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns unchanged, without near-duplicates: of each group the smallest doc_id stays.

    Of rows with the same doc_id one stays, and of rows without doc_id one for each text.
    """
    dropped = near_duplicates(docs, words, percent).where("not kept").select("doc_id").distinct()
    row = f"row_{uuid.uuid4().hex}"
    left = docs.join(stored(dropped), "doc_id", "left_anti")
    alone = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.sha2(F.col("text").cast("string"), 256)))
    return left.withColumn(row, alone).dropDuplicates([row]).drop(row).select(docs.columns)
