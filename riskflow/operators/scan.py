"""Skew-safe running aggregates over ordered rows of a key.

A window partitioned by the key alone sends every row of a busy key to one
task; a user holding a third of all rows would stall the job.  ``prefix_scan``
leaves ordinary keys whole and splits only keys with more than ``busy_rows``
rows, into buckets that are monotone in the scan order (a time bucket, or an
offset block).  For the split keys alone it computes

1. per (key, bucket) totals;
2. an exclusive running aggregate over those totals per key;

and puts each bucket's carried-in prefix as a header row in front of the
bucket.  The ordinary running window then runs per (key, bucket).  The big
input is shuffled once, and no task holds more than one bucket of a busy key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.settings import BUSY_ROWS

# Busy keys are known by the slot their hash falls in, so the list of them has at most this many entries.
KEY_SLOTS = 4096

_BUCKET = "_scan_bucket"
_HEADER = "_scan_row"


def _in(name: str) -> str:
    return f"_scan_in_{name}"


def _slot(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))


def _busy_slots(df: DataFrame, keys: list[str], busy_rows: int) -> DataFrame:
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > busy_rows)
    return counts.agg(F.collect_set(_slot(keys)))


def busy_keys(tables: list[DataFrame], keys: list[str], busy_rows: int = BUSY_ROWS) -> list[int]:
    """Slots of the keys with more than ``busy_rows`` rows in all tables together, counted right away.

    Scans over any parts of these tables take the list as ``busy``, so that
    they don't count again; without busy keys each reads its input once.
    """
    rows = tables[0].select(*keys)
    for other in tables[1:]:
        rows = rows.unionByName(other.select(*keys))
    return _busy_slots(rows, keys, busy_rows).first()[0]


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order: list[str],
    measures: list[tuple[str, str, Column]],
    frame: str = "inclusive",
    position: str | None = None,
    busy_rows: int = BUSY_ROWS,
    busy: list[int] | None = None,
) -> DataFrame:
    """Add running aggregates over each key's rows in ``order``.

    ``measures`` holds ``(name, op, expr)`` with op ``sum``, ``max``, ``min``
    or ``last`` (the latest non-null value).  ``frame`` is ``inclusive`` (rows
    up to and including the current one), ``exclusive`` (rows strictly before
    it in scan order; ties are ordered arbitrarily) or ``before_value`` (rows
    whose single order column is smaller than the current row's, so rows tied
    on it are excluded together).  ``bucket`` must not decrease along
    ``order`` within a key, and order values must be non-null.  ``position``
    names an optional column with the row's position inside its bucket, a
    tie-breaker for rows equal in ``order``.  ``busy_rows`` only decides how
    the work is split; results are the same for any value.  ``busy`` is what
    ``busy_keys`` found, by default busy keys are counted when the query runs.
    Sums over an empty frame are 0; other measures are null.
    """
    if frame == "before_value" and len(order) != 1:
        raise ValueError("before_value needs exactly one order column")
    split = F.array_contains(_busy_slots(df, keys, busy_rows).scalar() if busy is None else F.array(*map(F.lit, busy)).cast("array<bigint>"), _slot(keys))
    data = df.withColumn(_BUCKET, F.when(split, bucket)).withColumn(_HEADER, F.lit(1))
    for name, _, expr in measures:
        data = data.withColumn(_in(name), expr)

    totals_aggs = []
    for name, op, _ in measures:
        c = F.col(_in(name))
        if op == "sum":
            totals_aggs.append(F.sum(c).alias(_in(name)))
        elif op == "max":
            totals_aggs.append(F.max(c).alias(_in(name)))
        elif op == "min":
            totals_aggs.append(F.min(c).alias(_in(name)))
        elif op == "last":
            rank = F.when(c.isNotNull(), F.struct(*[F.col(o) for o in order]))
            totals_aggs.append(F.max_by(c, rank).alias(_in(name)))
        else:
            raise ValueError(f"unknown scan op {op}")
    totals = data.filter(F.col(_BUCKET).isNotNull()).groupBy(*keys, _BUCKET).agg(*totals_aggs)

    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, op, _ in measures:
        c = F.col(_in(name))
        agg = {"sum": F.sum(c), "max": F.max(c), "min": F.min(c), "last": F.last(c, ignorenulls=True)}[op]
        carried.append(agg.over(before).alias(_in(name)))
    headers = totals.select(*keys, _BUCKET, *carried, F.lit(0).alias(_HEADER))

    rows = data if busy == [] else data.unionByName(headers, allowMissingColumns=True)
    part = Window.partitionBy(*keys, _BUCKET)
    if frame == "before_value":
        w = part.orderBy(F.col(order[0]).asc_nulls_first()).rangeBetween(Window.unboundedPreceding, -1)
    else:
        ordered = part.orderBy(F.col(_HEADER), *[F.col(o) for o in order])
        upper = Window.currentRow if frame == "inclusive" else -1
        w = ordered.rowsBetween(Window.unboundedPreceding, upper)
    outs = []
    for name, op, _ in measures:
        c = F.col(_in(name))
        if op == "sum":
            outs.append(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(name))
        elif op == "max":
            outs.append(F.max(c).over(w).alias(name))
        elif op == "min":
            outs.append(F.min(c).over(w).alias(name))
        else:
            outs.append(F.last(c, ignorenulls=True).over(w).alias(name))
    if position:
        upto = part.orderBy(F.col(_HEADER), *[F.col(o) for o in order]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        outs.append(F.sum(_HEADER).over(upto).alias(position))
    base = [c for c in df.columns if c not in {m[0] for m in measures}]
    out = rows.select(*base, _HEADER, *outs).filter(F.col(_HEADER) == 1).drop(_HEADER)
    return out


def time_bucket(ts: Column, bucket_ms: int) -> Column:
    """Bucket of an epoch-millisecond time; monotone in time."""
    return F.floor(ts / F.lit(bucket_ms))
