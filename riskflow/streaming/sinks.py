"""Idempotent streaming sinks and how to read their final state.

* ``file_sink``: Spark's parquet file sink for append-only results; its
  commit log gives exactly-once output across restarts.
* ``batch_sink``: ``foreachBatch`` writing each micro-batch to its own
  ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
  replaces its own output.  Used for update and complete output modes, where
  readers take the latest version per key (``latest_per_key``) or the latest
  snapshot (``latest_snapshot``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BATCH = "batch_id"


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: str | None = None) -> Callable[[], DataStreamWriter]:
    def make() -> DataStreamWriter:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
        w = w.outputMode("append")
        return w.partitionBy(partition_by) if partition_by else w

    return make


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def batch_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
               transform: Callable[[DataFrame, int], DataFrame] | None = None) -> Callable[[], DataStreamWriter]:
    """``foreachBatch`` sink writing ``transform(batch, id)`` under ``path/batch_id=N``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, path, batch_id)

    def make() -> DataStreamWriter:
        return df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(mode)

    return make


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_batch(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote; no other folder is looked at."""
    return spark.read.parquet(f"{path}/{BATCH}={batch_id}")


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the newest batch folder."""
    rows = read_batches(spark, path)
    if rows is None:
        return None
    newest = rows.agg(F.max(BATCH)).first()[0]
    return None if newest is None else read_batch(spark, path, newest)


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest batch's version of each key (a partial aggregation)."""
    others = [c for c in rows.columns if c not in keys and c != BATCH]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, "_r.*")
