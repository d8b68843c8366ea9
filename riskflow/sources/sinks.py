"""Encoding records as keyed camelCase JSON for topics, and writing them out.

``to_json`` drops null fields by default; every encoder here passes
``ignoreNullFields=false`` so a null is written as ``null``, never omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.schemas import ALERT_FIELDS, AUTH_FIELDS, PROFILE_FIELDS, TRANSACTION_FIELDS
from riskflow.settings import AUTH_TOPIC, PROFILES_TOPIC, TRANSACTIONS_TOPIC

JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_wire_json(fields) -> Column:
    """JSON object of the snake_case columns under their camelCase names."""
    return F.to_json(F.struct(*[F.col(snake).alias(camel) for snake, camel, _ in fields]), JSON_OPTIONS)


def publish_profiles(profiles: DataFrame) -> DataFrame:
    """Profile records keyed by user for the profile topic."""
    return profiles.select(
        F.lit(PROFILES_TOPIC).alias("topic"),
        F.col("user_id").alias("key"),
        to_wire_json(PROFILE_FIELDS).alias("value"),
    )


def ingest_events(tx: DataFrame, auth: DataFrame) -> DataFrame:
    """Key every transaction and auth event by user and route it to its topic."""
    t = tx.select(F.lit(TRANSACTIONS_TOPIC).alias("topic"), F.col("user_id").alias("key"),
                  to_wire_json(TRANSACTION_FIELDS).alias("value"))
    a = auth.select(F.lit(AUTH_TOPIC).alias("topic"), F.col("user_id").alias("key"),
                    to_wire_json(AUTH_FIELDS).alias("value"))
    return t.unionByName(a)


def encode_alerts(alerts: DataFrame, *others: str) -> DataFrame:
    """Alerts as keyed JSON records, with `others` of their columns; NaN coordinates are written as the string "NaN"."""
    return alerts.select(F.col("user_id").alias("key"), to_wire_json(ALERT_FIELDS).alias("value"), *others)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Append alerts to the alert topic's folder as keyed JSON records (nulls written explicitly)."""
    write_records(encode_alerts(alerts), path)


def write_records(records: DataFrame, path: str, by_topic: bool = False, mode: str = "append") -> None:
    """Append records to a folder (one sub-folder per topic when ``by_topic``).

    A Kafka deployment writes the same frame with ``format("kafka")``.
    """
    writer = records.write.mode(mode)
    if by_topic:
        writer = writer.partitionBy("topic")
    writer.parquet(path)


def append_alerts(alerts: DataFrame, path: str) -> None:
    """Append alert rows to the alert table at ``path`` (Parquet)."""
    alerts.write.mode("append").parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: str | None = None) -> None:
    """Write a derived table (profiles, history, de-duplicated alerts, rejects) as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
