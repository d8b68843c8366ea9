"""Tumbling and sliding event-time windows over a user's transactions.

Tumbling windows are epoch aligned, ``[k*size, (k+1)*size)``.  Sliding windows
follow the records: a transaction at ``t`` defines the trailing window
``[t - size, t]`` and, when it holds a record, the following window
``[t + 1, t + 1 + size]``; both ends are inclusive and equal windows are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.predicates import window_start
from riskflow.operators.scan import prefix_scan
from riskflow.settings import OFFSET_BLOCK, WINDOW_TASK_ROWS


def tumbling_count(tx: DataFrame, size_ms: int, key: str = "user_id", time_col: str = "timestamp") -> DataFrame:
    """Rows per key and tumbling window, with the window's latest event time.

    A plain grouped count: partial aggregation combines rows map-side, so a
    busy key costs no more than any other.
    """
    ts = F.col(time_col)
    return (
        tx.select(F.col(key), ts.alias("_ts"))
        .groupBy(key, window_start(F.col("_ts"), size_ms).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.max("_ts").alias("last_timestamp"))
        .withColumn("window_end", F.col("window_start") + F.lit(size_ms))
    )


def window_updates(tx: DataFrame, size_ms: int, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """The changelog of tumbling window counts: after each arrival, its window's count.

    Arrival order is (partition, offset); copies sharing an offset count one
    after the other.  Each (user, window) is scanned in offset blocks, so even a
    window holding millions of rows is split across tasks.
    """
    rows = tx.select(
        "user_id", "transaction_id", "partition", "offset", "timestamp",
        window_start(F.col("timestamp"), size_ms).alias("window_start"),
    )
    block = F.struct(F.col("partition"), F.floor(F.col("offset") / F.lit(offset_block)))
    return prefix_scan(
        rows, ["user_id", "window_start"], block, ["partition", "offset"],
        [("running_count", "sum", F.lit(1).cast("bigint"))],
    )


def cents(amount) -> F.Column:
    """Amount rounded to cents as an exact decimal; a null amount counts as 0."""
    return F.coalesce(amount.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def window_tasks(tx: DataFrame, task_rows: int = WINDOW_TASK_ROWS) -> int | None:
    """Tasks over which to spread windows of these rows, counted right away; None leaves few rows to Spark's choice.

    Spark sizes tasks by the bytes they receive, but each row becomes several
    points in time that are sorted twice, many times those bytes.
    """
    rows = tx.count()
    return max(-(-rows // task_rows), int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))) if rows > task_rows else None


def sliding_windows(tx: DataFrame, size_ms: int, windows: str = "all", bucket_ms: int | None = None) -> DataFrame:
    """Every sliding window of each user's transactions with count, balance and last row.

    ``windows`` is ``all`` (trailing and following windows) or ``trailing``.
    The balance is minus the exact cent sum.

    A window belongs to the time bucket of its start, and each row is copied
    to the buckets whose windows can hold it, so every window is answered
    inside one (user, bucket) group: a single shuffle, and no task holds more
    of a busy user than a bucket.  Instead of a range frame, which costs rows
    times frame width, a window is the difference of two running totals, just
    before its start and at its end.  ``bucket_ms`` defaults to twice the
    window size, which copies a row one and a half times on average.  The
    number of tasks follows the number of rows, so that a task's memory doesn't.
    """
    if windows not in ("all", "trailing"):
        raise ValueError("windows must be 'all' or 'trailing'")
    tasks = window_tasks(tx)
    width = F.lit(bucket_ms or 2 * size_ms)
    size, ts, bucket = F.lit(size_ms), F.col("ts"), F.col("bucket")
    copies = (
        tx.select("user_id", F.col("timestamp").alias("ts"), "offset", "account_id", cents(F.col("amount")).alias("cents"))
        .withColumn("bucket", F.explode(F.sequence(F.floor((ts - size) / width), F.floor((ts + 1) / width))))
        .repartition(*[tasks] if tasks else [], "user_id", "bucket")
    )

    def own(start):
        return F.when(F.floor(start / width) == bucket, start)

    trailing = own(ts - size)
    following = own(ts + 1) if windows == "all" else F.lit(None).cast("bigint")

    def point(x, opens=None, closes=None, row=False):
        """Running totals at x are those before the window ``opens`` and at the end of ``closes``."""
        none = F.lit(None).cast("bigint")
        return F.struct(x.alias("x"), F.lit(row).alias("is_row"), (none if opens is None else opens).alias("opens"),
                        (none if closes is None else closes).alias("closes"))

    points = F.array(
        point(ts, opens=following, closes=trailing, row=True),
        F.when(trailing.isNotNull(), point(ts - size - 1, opens=trailing)),
        F.when(following.isNotNull(), point(ts + size + 1, closes=following)),
    )
    last = F.struct("ts", "offset", "account_id")
    probed = copies.select("user_id", "bucket", "cents", last.alias("row"), F.explode(points).alias("p")).filter("p IS NOT NULL")
    is_row = F.col("p.is_row")
    upto = Window.partitionBy("user_id", "bucket").orderBy("x").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = probed.select(
        "user_id", "bucket", F.col("p.x").alias("x"), F.col("p.opens").alias("opens"), F.col("p.closes").alias("closes"),
        is_row.cast("bigint").alias("n"), F.when(is_row, F.col("cents")).alias("cents"), F.when(is_row, F.col("row")).alias("row"),
    ).select(
        "user_id", "bucket", "opens", "closes",
        F.sum("n").over(upto).alias("n"), F.coalesce(F.sum("cents").over(upto), F.lit(0)).alias("total"), F.max("row").over(upto).alias("last"),
    )
    ends = F.array(F.struct(F.col("opens").alias("start"), F.lit(False).alias("end")), F.struct(F.col("closes").alias("start"), F.lit(True).alias("end")))
    at_end = F.col("w.end")
    found = (
        totals.select("user_id", "bucket", "n", "total", "last", F.explode(ends).alias("w"))
        .filter("w.start IS NOT NULL")
        .groupBy("user_id", "bucket", F.col("w.start").alias("window_start"))
        .agg(
            (F.max(F.when(at_end, F.col("n"))) - F.max(F.when(~at_end, F.col("n")))).alias("transactions"),
            # equal windows have equal totals, so any of them will do
            (F.max(F.when(~at_end, F.col("total"))) - F.max(F.when(at_end, F.col("total")))).cast("decimal(18,2)").alias("balance"),
            F.max(F.when(at_end, F.col("last"))).alias("last"),
        )
    )
    return found.filter("transactions > 0").select(
        "user_id", "window_start", (F.col("window_start") + size).alias("window_end"), "transactions", "balance",
        F.col("last.account_id").alias("last_account_id"), F.col("last.ts").alias("last_timestamp"),
    )


def sliding_outflow(tx: DataFrame, size_ms: int, windows: str = "all") -> DataFrame:
    """Per sliding window of each user: negated exact sum (balance), count, last account and time.

    The window aggregate under the account-emptying rule; see ``sliding_windows``.
    """
    return sliding_windows(tx, size_ms, windows)
