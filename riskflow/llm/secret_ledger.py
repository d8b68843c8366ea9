"""Secrets in texts, with a ledger of contents that were scanned before.

A document version is addressed by the SHA-256 of its text. Only contents that the ledger does not hold for the current
version of the rules are scanned, each once, however many documents share them; the findings are joined back to all of
those documents. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.components import stored

#: A private key from its first to its last line. Without a last line it ends with its base64 lines, of which only the last
#: may be short; a first line that no key follows counts alone.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s*+(?:Proc-Type|DEK-Info):\s*+\S++)*+"
    r"(?:(?:[\s\\>#*]*+[A-Za-z0-9+/]{16,}+=*+)++"
    r"(?:[^\S\n]*+[\\\n]?+[\x20\t>#*]*+[A-Za-z0-9+/]++(?:=++|(?=[^\S\n]*+(?:\n|\z))))?+)?+)"
)
#: Kinds of secrets: a pattern, and the group and least length that make a match count.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "pem": (PRIVATE_KEY, 0, 1),
}
#: Kinds with a count and a digest of their own; the others only add spans.
COUNTED = ("assign", "access", "hex")
PLACEHOLDER = "[secret]"

SIZES = "array<struct<rank:int,place:int,gap:int,length:int,counts:boolean>>"
#: Code points in the parts from which a redacted text is put together.
PART = 1024


def version(rules: dict[str, tuple[str, int, int]] = RULES) -> Column:
    """A version of the rules that changes with any of them."""
    return F.sha2(F.lit(repr(sorted(rules.items()))), 256)


def sizes(text: Column, found: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """For the leftmost matches that do not overlap: code points before each one and in it, and whether it counts."""
    both = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    counts = lambda match: F.length(F.regexp_extract(match, pattern, group)) >= least
    sized = F.transform(F.slice(both, 1, F.size(found)), lambda x, place: F.struct(
        F.lit(rank).alias("rank"), place.alias("place"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"), counts(x["match"]).alias("counts")))
    return F.when(F.size(found) > 0, sized).otherwise(F.array().cast(SIZES))


def spans(texts: DataFrame, rules: dict[str, tuple[str, int, int]]) -> DataFrame:
    """(blob, spans) for texts (blob, text), spans ordered by start, then kind. Repeated texts count once.

    Positions are running totals over the matches of a text, so that thousands of secrets in one text take time in
    proportion. Only sizes are shuffled, never texts.
    """
    found = texts.select("*", *(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias(kind) for kind, (pattern, *_) in rules.items()))
    every = F.concat(*(sizes(F.col("text"), F.col(kind), rank, *rule) for rank, (kind, rule) in enumerate(rules.items())))
    rows = found.select("blob", F.explode_outer(every).alias("match")).select("blob", "match.*")
    once = rows.repartition("blob").dropDuplicates(["blob", "rank", "place"])
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "rank").orderBy("place")).cast("int")
    placed = once.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    return placed.groupBy("blob").agg(F.sort_array(F.collect_list(F.when(F.col("counts"), F.struct("start", "rank", "end")))).alias("spans"))


def addressed(docs: DataFrame) -> DataFrame:
    """Documents with the address of their content and a key that only equal rows share."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.xxhash64(doc_id, text).alias("key"), F.sha2(text, 256).alias("blob"), text.alias("text"))


def new_entries(docs: DataFrame, ledger: DataFrame | None = None, rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """Ledger rows (blob, version, spans) for the contents that the ledger lacks under these rules.

    A caller keeps the ledger by appending them to its table. Spans are ordered by start, then kind.
    """
    texts = addressed(docs)
    unseen = texts.groupBy("blob").agg(F.min("key").alias("key"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("version") == version(rules)), "blob", "left_anti")
    scanned = texts.join(unseen, ["blob", "key"]).select("blob", "text")
    return spans(scanned, rules).select("blob", version(rules).alias("version"), "spans")


def known_entries(docs: DataFrame, ledger: DataFrame | None, rules: dict[str, tuple[str, int, int]]) -> DataFrame:
    fresh = stored(new_entries(docs, ledger, rules)).select("blob", "spans")
    return fresh if ledger is None else fresh.unionByName(ledger.where(F.col("version") == version(rules)).select("blob", "spans"))


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """(doc_id, blob, spans) for every document: spans are structs of kind, start and end, end exclusive.

    A null or empty text has no secrets; repeated rows give repeated rows; an empty table gives an empty table.
    """
    kinds = F.array(*map(F.lit, rules))
    found = addressed(docs).select("doc_id", "blob").join(known_entries(docs, ledger, rules), "blob", "left")
    named = F.transform("spans", lambda s: F.struct(kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", "blob", named.alias("spans"))


def clean_stretches(entries: DataFrame) -> DataFrame:
    """(blob, stretches, rest): what lies before each covered stretch of a text, and where the last one ends."""
    rows = entries.select("blob", F.explode("spans").alias("span")).select("blob", "span.*")
    before = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    reached = rows.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
    stretch = F.when(F.col("start") >= F.col("reached"), F.struct(F.col("reached").alias("start"), F.col("start").alias("end")))
    return reached.groupBy("blob").agg(F.sort_array(F.collect_list(stretch)).alias("stretches"), F.max("end").alias("rest"))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """Code points start to end of a text given in parts of equal size, without a walk through all of the text."""
    first, last = F.floor(start / PART).cast("int"), F.floor(end / PART).cast("int")
    part = lambda i: F.coalesce(F.get(parts, i), F.lit(""))
    across = F.concat(
        F.substring(part(first), start % PART + 1, F.lit(PART)),
        F.array_join(F.slice(parts, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(part(last), F.lit(1), end % PART),
    )
    return F.when(first == last, F.substring(part(first), start % PART + 1, end - start)).otherwise(across)


def redact_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: dict[str, tuple[str, int, int]] = RULES) -> DataFrame:
    """The documents, all columns kept, with a placeholder for each stretch of text that secrets cover.

    Texts without secrets stay as they are, nulls included; an empty table gives an empty table. Time and memory grow
    in proportion to a text and its secrets, however many it has.
    """
    text, entries = F.col("doc.text"), clean_stretches(known_entries(docs, ledger, rules))
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256).alias("blob"))
    parts = F.when(F.col("rest").isNotNull(), F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0)))
    joined = packed.join(entries, "blob", "left").withColumn("parts", parts)
    kept = F.transform("stretches", lambda s: cut(F.col("parts"), s["start"], s["end"]))
    clean = F.array_join(F.concat(kept, F.array(cut(F.col("parts"), F.col("rest"), F.length(text)))), PLACEHOLDER)
    redacted = F.when(F.col("rest").isNull(), text).otherwise(clean)
    return joined.select(*((redacted if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))
