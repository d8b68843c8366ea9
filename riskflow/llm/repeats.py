"""Byte strings that occur more than once in a collection, found in suffix arrays over sampled positions.

A suffix array over all bytes would be many times the size of the texts. Instead, every string of the wanted length
names an anchor, a short gram that it shares with all of its copies. Only anchors that occur again matter. Their
surroundings, equal ones once, form a suffix array for each anchor: sorted by the bytes that follow it, with the lengths
of common prefixes. A stack scan gives its tree of common-prefix intervals. Each interval is sorted and scanned again
by the bytes before the anchor; where those differ, a repeat ends on the left as well, and the interval holds all of
its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.blocks import CODES, Block, Powers, Rolling, text_blocks
from riskflow.llm.components import stored

LENGTH = 200
ANCHOR = 32
#: Different surroundings of one anchor that one suffix array may hold; more are compared string by string.
ARRAY_ROWS = 1 << 14
#: Positions and lengths share a 64-bit number; lengths take the lower 16 bits each. A span is up to
#: 2 * length - ANCHOR bytes long, which limits the length of strings.
SHIFT, LOW = 16, (1 << 16) - 1
MAX_LENGTH = (LOW + ANCHOR) // 2
SLICE_ROWS = 256



def runs(block: Block, powers: Powers, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings of `length` bytes that share an anchor.

    The anchor of a string is the 32-byte gram in it whose hash is lowest, the first one of equals. Equal strings have
    equal anchors at equal offsets, so strings can only be equal if their anchors are. Each run has its document, the
    positions of its first and last string and of its anchor, and hashes of the anchor and of all bytes it covers.
    """
    rolling = Rolling(CODES[block.data], powers)
    n = len(block.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return {k: none for k in ("doc", "first", "last", "at", "anchor", "covered")}
    grams = np.arange(n - ANCHOR + 1)
    hashes = rolling.of(grams, grams + ANCHOR)
    order = (hashes & np.uint64(0xFFFFFFFF << 32)) | grams.astype(np.uint64)
    wide = length - ANCHOR + 1  # grams in a string
    step = 1
    while 2 * step <= wide:
        order = np.minimum(order[:-step], order[step:])
        step *= 2
    if step < wide:
        order = np.minimum(order[: len(order) - (wide - step)], order[wide - step :])
    at = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int64)
    long = np.diff(block.offsets) >= length
    np.add.at(inside, block.offsets[:-1][long], 1)
    np.add.at(inside, block.offsets[1:][long] - length + 1, -1)
    inside = np.cumsum(inside)[: len(at)] > 0
    new = np.append(True, (at[1:] != at[:-1]) | ~inside[:-1])
    first = np.flatnonzero(new & inside)
    stops = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    at = at[first]
    return {"doc": block.doc_of(first), "first": first, "last": stops, "at": at, "anchor": hashes[at], "covered": rolling.of(first, stops + length)}


def keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that only equal rows share; a null text counts as empty, a null doc_id as a value of its own."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-1)).alias("id"), F.xxhash64(doc_id, text).alias("key"), text.alias("text"))


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs of strings whose anchor occurs again: id, key, anchor, covered and place.

    place packs the position of the run with the number of further strings in it and the distance to its anchor.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(runs(block, powers, length)["anchor"].view(np.int64))], ["anchor"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for block in text_blocks(batches):
            found = runs(block, powers, length)
            doc = found.pop("doc")
            hashes = [found.pop(k).view(np.int64) for k in ("anchor", "covered")]
            first, last, at = found.values()
            place = (first - block.offsets[doc] << 2 * SHIFT) + (last - first << SHIFT) + at - first
            ids = [block.rows.column(i).take(pa.array(doc)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, [*hashes, place])], ["id", "key", "anchor", "covered", "place"])

    again = stored(texts.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor"))
    found = texts.select("id", "key", "text").mapInArrow(places, "id long, key long, anchor long, covered long, place long")
    return stored(found.join(again, "anchor"))


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches in pieces of a few rows, so that Python holds few texts at a time."""
    return (batch.slice(at, SLICE_ROWS) for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS))


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (length, first, end) of a sorted list whose members share a prefix of that length, by a stack scan.

    common[i] is the length that entries i and i + 1 share. Prefixes shorter than `least` are left out.
    """
    stack: list[tuple[int, int]] = []
    for i, now in enumerate([*common, -1]):
        start = i
        while stack and stack[-1][0] > now:
            length, start = stack.pop()
            yield length, start, i + 1
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, start))


def shared(texts: list[bytes]) -> list[int]:
    """Lengths of the common prefixes of neighbours."""
    lengths = []
    for a, b in zip(texts, texts[1:]):
        size = min(len(a), len(b))
        differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
        lengths.append(size - (differ.bit_length() + 7) // 8)
    return lengths


def maximal_repeats(members: list[tuple[int, bytes, bytes]], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """Repeats (bytes before the anchor, bytes from it on, occurrences) in the surroundings of one anchor.

    Members are (covered, reversed bytes before the anchor, bytes from the anchor on).
    """
    members = sorted(members, key=lambda m: m[2])
    for right, first, end in intervals(shared([m[2] for m in members]), ANCHOR):
        inside = sorted((m[1], m[0]) for m in members[first:end])
        for left, a, b in intervals(shared([m[0] for m in inside]), max(0, length - right)):
            yield left, right, [covered for _, covered in inside[a:b]]


def largest_parts(repeats: Iterator[tuple[int, int, list[int]]]) -> list[tuple[int, int, int]]:
    """(covered, before, after) of all occurrences, without those inside a longer repeat at the same place."""
    longest: dict[int, dict[int, int]] = {}
    for left, right, occurrences in repeats:
        for covered in occurrences:
            sides = longest.setdefault(covered, {})
            sides[right] = max(left, sides.get(right, -1))
    parts = []
    for covered, sides in longest.items():
        most = -1
        for right, left in sorted(sides.items(), reverse=True):
            if left > most:
                most = left
                parts.append((covered, left, right))
    return parts


def compare_surroundings(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """(covered, before, after): parts of the runs, in bytes before and after their anchor, that repeat elsewhere."""
    kinds = found.groupBy("anchor", "covered").agg(F.count("*").alias("times"), F.min(F.struct("id", "key", "place")).alias("where"))
    kinds = stored(kinds.select("anchor", "covered", "times", "where.*"))
    before, more = F.col("place").bitwiseAND(F.lit(LOW)), F.shiftright("place", SHIFT).bitwiseAND(F.lit(LOW))
    whole = kinds.where("times > 1").select("covered", before.alias("before"), (more + length - before).alias("after"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = stored(kinds.join(several, "anchor").select("anchor", "covered", "kinds", "id", "key", "place"))
    slices = F.collect_list(F.struct("anchor", "covered", "kinds", "place")).alias("slices")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            rows = []
            for text, parts in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                for p in parts.as_py():
                    first, more, left = p["place"] >> 2 * SHIFT, p["place"] >> SHIFT & LOW, p["place"] & LOW
                    rows.append((p["anchor"], p["covered"], p["kinds"], text[first : first + left], text[first + left : first + more + length]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names, types = ["anchor", "covered", "kinds", "before", "after"], [pa.int64()] * 3 + [pa.binary()] * 2
    places = wanted.groupBy("id", "key").agg(slices)
    around = texts.withColumn("text", F.col("text").cast("binary")).join(places, ["id", "key"]).select("text", "slices").mapInArrow(cut, "anchor long, covered long, kinds long, before binary, after binary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4))))
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = {covered: (covered, before[::-1], after) for _, covered, before, after in group}
            repeats = largest_parts(maximal_repeats([*members.values()], length))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*repeats)] if repeats else [pa.array([], pa.int64())] * 3, ["covered", "before", "after"])

    around = stored(around)
    few = around.where(F.col("kinds") <= ARRAY_ROWS).select("anchor", "covered", "before", "after")
    repeats = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(scan, "covered long, before long, after long")
    # anchors with very many surroundings: each string on its own, equal ones counted before they are shuffled
    many = around.where(F.col("kinds") > ARRAY_ROWS)
    offset = F.explode(F.sequence(F.greatest(F.lit(0), length - F.length("after")), F.length("before")))
    string = F.concat(F.substring("before", F.length("before") - F.col("offset") + 1, F.col("offset")), F.substring("after", F.lit(1), length - F.col("offset")))
    strings = many.withColumn("offset", offset).select("covered", "offset", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b"))
    twice = strings.groupBy("a", "b").count().where("count > 1").select("a", "b")
    single = strings.join(twice, ["a", "b"]).select("covered", F.col("offset").cast("long").alias("before"), (length - F.col("offset")).cast("long").alias("after"))
    return whole.unionAll(repeats).unionAll(single)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, key, spans): for texts with repeated strings of `length` bytes, the parts that such strings cover.

    A span packs its start and, in the lower 16 bits, its length.
    """
    texts = keyed(docs)
    found = repeated_runs(texts, length)
    parts = compare_surroundings(texts, found, length).groupBy("covered").agg(F.collect_set(F.struct("before", "after")).alias("parts"))
    # a part inside another adds nothing
    largest = F.filter("parts", lambda p: ~F.exists("parts", lambda q: (p != q) & (p["before"] <= q["before"]) & (p["after"] <= q["after"])))
    placed = found.join(stored(parts.select("covered", largest.alias("parts"))), "covered")
    anchor = F.shiftright("place", 2 * SHIFT) + F.col("place").bitwiseAND(F.lit(LOW))
    spans = F.transform("parts", lambda p: F.shiftleft(anchor - p["before"], SHIFT) + p["before"] + p["after"])
    return stored(placed.select("id", "key", F.explode(spans).alias("span")).groupBy("id", "key").agg(F.collect_list("span").alias("spans")))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (maximal spans of bytes, end exclusive) and the kept bytes.

    A byte is removed if a string of `length` bytes that covers it also starts anywhere else in the collection, in the
    same text included; strings are judged on the texts as given. Texts are UTF-8; a null or empty text has no bytes.
    Repeated rows are copies of each other and lose all strings of that length; an empty table gives an empty table.
    `length` is from 32 to 32,783 bytes; others raise a ValueError.
    """
    if not ANCHOR <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {ANCHOR} to {MAX_LENGTH}, not {length}")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            removed, kept, sizes = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text, merged = text.as_py(), []
                for span in sorted(set(spans or [])):
                    start = span >> SHIFT
                    end = start + (span & LOW)
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                edges = [0, *(p for span in merged for p in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in merged])
                sizes.append(len(text))
            spans = pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    texts = keyed(docs).join(repeated_spans(docs, length), ["id", "key"], "left")
    plain = texts.select("doc_id", F.col("text").cast("binary"), "spans")
    return plain.mapInArrow(remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
