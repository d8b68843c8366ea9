"""Connected components of a table of links, by alternating star contractions; written tables cut the lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import ensure_work_dir


def stored(frame: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that nothing is computed twice or lost with an executor.

    The shuffle files behind them are of no more use and are removed at once instead of at the end of the session.
    """
    spark, setting = frame.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    ensure_work_dir(spark)
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(setting, before)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), component being its smallest reachable node.

    Every round links each node to the smallest neighbour of its larger, then of its smaller neighbours, which keeps
    the number of links and ends in one star per component. Links of a node with itself or null ends are ignored.
    """
    pair = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    stars = stored(links.where("a != b").select(*pair).distinct())
    seen = None
    while (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())) != seen:
        seen = now
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.unionAll(lowest.select("u", F.col("m").alias("v"))).distinct())
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
