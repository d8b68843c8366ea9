"""Turns a table of raw documents into token ids for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it kept. All but the last return
the columns of `documents`. Stage results are written as Parquet, so a lost executor never sets the run back by more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm import mixing, near_dedup, pieces, quality, secret_ledger
from riskflow.session import run_folder
from riskflow.sources.tables import table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves too much."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_dedup.keep_one_of_each(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces credentials by a placeholder; all documents stay."""
    return secret_ledger.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents so that sources have their target weights; a small source may give a document twice."""
    return mixing.mix_sources(docs).select("document.*")


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids of each text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secrets", documents_without_secrets),
    ("source mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of a folder; the files between stages lie in spark.checkpoint.dir."""
    docs, target = table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
