"""Short fingerprints of texts by one-permutation MinHash, and the likeness of texts by their fingerprints.

Every five-word shingle is hashed once. The upper bits of the hash choose one of 128 bins, each of which keeps its
lowest hash. An empty bin borrows from the first filled bin in an order of its own, as optimal densification asks for.
Eight low bits of each bin are stored; chance matches of those bits are taken out of the likeness. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = 5
BIN_BITS, KEPT_BITS = 7, 8
BINS = 1 << BIN_BITS
#: Each bin visits the others in steps of its own odd length; the inverses tell when it reaches a given bin.
STEPS = [(2 * i * i + 6 * i + 37) * 2 % BINS + 1 for i in range(BINS)]
INVERSES = [pow(step, -1, BINS) for step in STEPS]
#: Bins looked up one by one before all filled ones are compared.
TRIES = 8
#: Stretches of doc_id in which neighbours are looked up; their number bounds the table of borders.
STRETCH_ROWS, MOST_STRETCHES = 4096, 1 << 16
#: Quantiles of doc_id that part the stretches, so that ids may be spread unevenly.
QUANTILES = 512


def bin_of(value: Column) -> Column:
    return F.shiftright(value, 64 - BIN_BITS).cast("int") + BINS // 2


def with_bins(frame: DataFrame, text: str, name: str) -> DataFrame:
    """Adds the fingerprint of a text column as an array of bytes; a text without words gives an empty array."""
    others = [c for c in frame.columns if c != name]
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = frame.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"))
    at = F.col("_words")
    rolled = F.transform(F.sequence(F.lit(0), F.size(at) - WORDS), lambda i: F.xxhash64(*(F.get(at, i + k) for k in range(WORDS))))
    shingles = F.when(F.size(at) >= WORDS, rolled).when(F.size(at) > 0, F.array(F.xxhash64(at)))
    ranked = hashed.select(*others, F.sort_array(F.coalesce(shingles, F.array().cast("array<long>"))).alias("_ranked"))
    ranks = F.col("_ranked")
    lowest = F.filter(ranks, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ranks, i - 1))))
    filled = ranked.select(*others, lowest.alias("_lowest"))
    kept = F.col("_lowest")
    mapped = filled.select(*others, "_lowest", F.map_from_arrays(F.transform(kept, bin_of), kept).alias("_bins"))
    steps, inverses = (F.array(*map(F.lit, table)) for table in (STEPS, INVERSES))

    def value(b: Column) -> Column:
        """The hash of bin b, or of the first filled bin on its way."""
        tried = [F.col("_bins")[(b + t * F.get(steps, b)).bitwiseAND(F.lit(BINS - 1))] for t in range(TRIES)]
        reached = F.array_min(F.transform(kept, lambda x: F.struct(((bin_of(x) - b) * F.get(inverses, b)).bitwiseAND(F.lit(BINS - 1)), x.alias("x"))))
        return F.coalesce(*tried, reached["x"])

    dense = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), value)
    bins = F.when((F.size(kept) == BINS) | (F.size(kept) == 0), kept).otherwise(dense)
    low = (1 << KEPT_BITS) - 1
    return mapped.select(*others, F.transform(bins, lambda x: (x.bitwiseAND(F.lit(low)) - 128).cast("tinyint")).alias(name))


def written(bins: Column) -> Column:
    """A fingerprint in hexadecimal, two digits for each bin."""
    return F.lower(F.array_join(F.transform(bins, lambda x: F.lpad(F.hex(x.cast("int") + 128), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1; texts without words are like each other only."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + F.coalesce(x, F.lit(0)))
    chance = 1 / (1 << KEPT_BITS)
    estimate = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, text, bins) for every document; null texts count as empty, equal texts have equal fingerprints."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return with_bins(texts, "text", "bins")


def stretch_of(docs: DataFrame) -> Column:
    """A number that rises with doc_id and has about STRETCH_ROWS rows for each value; rows without doc_id come first.

    Quantiles cut the ids into sections of like numbers of rows, each of which is cut into stretches of equal length.
    """
    known = docs.agg(F.count("*").alias("n"), F.percentile_approx("doc_id", [i / QUANTILES for i in range(QUANTILES + 1)]).alias("ids")).first()
    stretches = min(MOST_STRETCHES, -(-known.n // STRETCH_ROWS) or 1)
    borders = sorted(set((known.ids or [0])[:: -(-QUANTILES // stretches)]))
    parts = -(-stretches // len(borders))
    lows, place = F.array(*map(F.lit, borders)).cast("array<long>"), F.col("doc_id")
    section = F.greatest(F.size(F.filter(lows, lambda low: low <= place)) - 1, F.lit(0))
    low, high = F.get(lows, section).cast("double"), F.get(lows, section + 1).cast("double")
    part = F.floor((place.cast("double") - low) / F.greatest(high - low, F.lit(1.0)) * parts)
    inside = F.least(F.greatest(F.coalesce(part, F.lit(0)), F.lit(0)), F.lit(parts - 1))
    return (section * parts + inside).cast("int")


def with_next(docs: DataFrame) -> DataFrame:
    """Each document of `fingerprints` with next_text and next_bins of the following one; the last is followed by the first.

    Documents are in order of doc_id, nulls first, and rows with the same doc_id in order of their text's hash. They are
    dealt to stretches of doc_id; the first row of each stretch, at most 65,536 in all, is lent to the stretch before.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = docs.withColumn("place", place).withColumn("tie", F.xxhash64("doc_id", "text"))
    rows = rows.withColumn("stretch", stretch_of(docs))
    firsts = rows.groupBy("stretch").agg(F.min(F.struct("place", "tie")).alias("first"))
    everywhere = Window.orderBy("stretch")
    before = F.coalesce(F.lag("stretch").over(everywhere), F.max("stretch").over(Window.partitionBy()))
    lent = firsts.select("first.place", "first.tie", before.alias("before"))
    both = rows.join(F.broadcast(lent), ["place", "tie"], "left")
    own = F.struct(F.col("stretch"), F.lit(False).alias("guest"))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.col("before").alias("stretch"), F.lit(True).alias("guest"))))
    dealt = both.withColumn("copy", F.explode(copies)).select("doc_id", "text", "bins", "place", "tie", "copy.*")
    following = Window.partitionBy("stretch").orderBy("guest", "place", "tie")
    paired = dealt.withColumn("next_text", F.lead("text").over(following)).withColumn("next_bins", F.lead("bins").over(following))
    return paired.where("not guest").select("doc_id", "text", "bins", "next_text", "next_bins")


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text against itself with its second half taken from the next document.

    The last floor(n / 2) code points are replaced by as many, or all, from the start of the next text. One row per
    document with doc_id, n_chars, edited (the edited text), bins, edited_bins, near_edited and near_next. An empty
    table gives an empty table.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(fingerprints(docs)).select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
    found = with_bins(pairs, "edited", "edited_bins")
    near_edited, near_next = likeness(F.col("bins"), F.col("edited_bins")), likeness(F.col("bins"), F.col("next_bins"))
    return found.select("doc_id", "n_chars", "edited", "bins", "edited_bins", near_edited.alias("near_edited"), near_next.alias("near_next"))
