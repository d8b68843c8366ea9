"""One job per operator over the stored table `documents`: job(spark, folder) gives the full result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import fingerprints, licenses, mixing, near_dedup, personal_data, pieces, quality, repeats, secret_ledger, toxicity, vector_dedup
from riskflow.sources.tables import table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of documents without the 200-byte strings that occur elsewhere, as sizes and a digest."""
    found = repeats.without_repeats(documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates of each other, and which one of each group to keep."""
    return near_dedup.near_duplicates(documents(spark, folder))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat themselves too much to train on."""
    return quality.repetition_quality(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.find_personal_data(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences documents declare."""
    return licenses.find_licenses(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens documents have, with digests of their ids and of the text decoded from them."""
    return pieces.token_digests(documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials, as counts, spans and a digest of the spans of the counted kinds."""
    found = secret_ledger.find_secrets(documents(spark, folder))

    def written(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_ledger.COUNTED))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secret_ledger.COUNTED]
    digest = F.sha2(F.array_join(F.transform(base, written), ","), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), F.array_join(F.transform("spans", written), ",").alias("spans"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, how often and in which order, so that no source dominates."""
    docs = documents(spark, folder).select("doc_id", "source", mixing.word_count().alias("n_tokens"))
    return mixing.mix_sources(docs, F.col("n_tokens")).select("document.doc_id", "source", "n_tokens", "weight", "epoch", "block", "place")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike fingerprints find each document, an edited version of it and the next document."""
    found = fingerprints.edited_likeness(documents(spark, folder))
    names = [fingerprints.written(F.col(c)).alias(name) for c, name in (("bins", "fingerprint"), ("edited_bins", "edited_fingerprint"))]
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *names, "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document reads. A third of the documents, by a checksum of doc_id, is held out of the fitting."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near-duplicates of each other, and which one of each group to keep."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))
