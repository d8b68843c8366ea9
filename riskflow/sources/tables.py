"""Readers for the stored tables a deployment keeps in one folder.

Each table is one Parquet dataset named ``{folder}/{name}.parquet``, read
with its fixed schema (never inferred).  Jobs select only what they need, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskflow.schemas import (
    ALERT_SCHEMA,
    AUTH_SCHEMA,
    CLIENT_DOCUMENT_SCHEMA,
    CLIENT_FILE_SCHEMA,
    PROFILE_CHANGELOG_SCHEMA,
    RAW_RECORD_SCHEMA,
    TRANSACTION_SCHEMA,
)

TRANSACTIONS = "bank_transactions"
AUTH_EVENTS = "auth_events"
PROFILE_CHANGELOG = "profile_changelog"
CLIENT_FILES = "client_files"
RAW_RECORDS = "raw_records"
ALERT_LOG = "alert_log"


SCHEMAS = {
    TRANSACTIONS: TRANSACTION_SCHEMA,
    AUTH_EVENTS: AUTH_SCHEMA,
    PROFILE_CHANGELOG: PROFILE_CHANGELOG_SCHEMA,
    CLIENT_FILES: CLIENT_FILE_SCHEMA,
    RAW_RECORDS: RAW_RECORD_SCHEMA,
    ALERT_LOG: ALERT_SCHEMA,
}


def table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one stored table with its fixed schema (any other table as the files declare it)."""
    reader = spark.read
    schema = schema or SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, TRANSACTIONS)


def auth_events(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, AUTH_EVENTS)


def profile_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, PROFILE_CHANGELOG)


def client_files(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, CLIENT_FILES)


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, RAW_RECORDS)


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, ALERT_LOG)


def read_client_documents(spark: SparkSession, path: str) -> DataFrame:
    """Exported client files (one JSON document each) from a folder, as the ``client_files`` table.

    Every file in the folder is read with the fixed document schema; the
    file name comes from the file's path.
    """
    docs = spark.read.schema(CLIENT_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    name = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1)
    return docs.select(name.alias("file_name"), "generated_at", "total_clients", "clients")
