"""Replaying stored tables as live feeds, in arrival order.

Backfills and tests drive the streaming queries from stored history: each
table is staged once, split into arrival-time slices (boundaries from an
approximate quantile, shared by all tables), and slices are then appended in
order to folders the file stream source watches.  Every query sees rows in
``record_time`` order, slice by slice, exactly as from a topic.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_value(df: DataFrame, name: str):
    """Timestamps order by their microseconds; numbers (epoch ms) by themselves."""
    if isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


class Replay:
    """Stage tables under ``folder`` and feed them slice by slice."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, DataFrame], slices: int = 4,
                 order_col: str = "record_time", bounds: list[int] | None = None):
        """``bounds`` are the first order values of all slices but the first; by default slices are of like size."""
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schemas = {name: df.schema for name, df in tables.items()}
        self.fed = 0
        self.slices = slices if bounds is None else len(bounds) + 1
        bounds = self._boundaries(tables, order_col, slices) if bounds is None else bounds
        for name, df in tables.items():
            at = F.coalesce(_order_value(df, order_col), F.lit(-(2**63)))
            slice_of = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= at))
            df.withColumn("slice", slice_of).write.partitionBy("slice").mode("overwrite").parquet(self._staged(name))
            # An empty, schema-only write creates the feed folder the stream source watches.
            df.limit(0).write.mode("append").parquet(self.feed_path(name))

    @staticmethod
    def _boundaries(tables, order_col, slices) -> list[int]:
        times = None
        for df in tables.values():
            t = df.select(_order_value(df, order_col).alias("t"))
            times = t if times is None else times.unionByName(t)
        probs = [i / slices for i in range(1, slices)]
        return sorted({int(b) for b in times.approxQuantile("t", probs, min(0.001, 0.1 / slices))}) if probs else []

    def _staged(self, name: str) -> str:
        return f"{self.folder}/staged/{name}"

    def feed_path(self, name: str) -> str:
        return f"{self.folder}/feed/{name}"

    def stream(self, name: str) -> DataFrame:
        """The table as a streaming DataFrame over its feed folder."""
        return self.spark.readStream.schema(self.schemas[name]).parquet(self.feed_path(name))

    def append(self, names) -> None:
        """Append the current slice of the named tables to their feeds."""
        for name in names:
            rows = self.spark.read.parquet(self._staged(name)).filter(F.col("slice") == self.fed).drop("slice")
            rows.write.mode("append").parquet(self.feed_path(name))

    def each_slice(self) -> Iterator[int]:
        """Append one slice of all tables after the other, giving its number each time."""
        while self.fed < self.slices:
            self.append(self.schemas)
            yield self.fed
            self.fed += 1


def drive(replay: Replay, stages: list) -> None:
    """Feed every slice, running the queries to completion after each stage.

    ``stages`` is a list of ``(table names, writers)``: for each slice, each
    stage appends its tables' rows and then runs its writers (unstarted
    ``DataStreamWriter`` factories) with an ``availableNow`` trigger,
    concurrently, until all have drained the feed.  Every run resumes from
    its checkpoint, so a replay also exercises stop and restart on every
    slice, and a later stage (a rule) sees what an earlier one (a profile
    table) has written.
    """
    while replay.fed < replay.slices:
        for names, writers in stages:
            replay.append(names)
            queries = [make().trigger(availableNow=True).start() for make in writers]
            for query in queries:
                query.awaitTermination()
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
        replay.fed += 1
