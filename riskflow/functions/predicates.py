"""Row predicates used by the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def amount_above(amount: Column, threshold: float, inclusive: bool = False) -> Column:
    """``amount > threshold`` (or ``>=``); null and NaN never qualify."""
    cmp = amount >= F.lit(threshold) if inclusive else amount > F.lit(threshold)
    return amount.isNotNull() & ~F.isnan(amount) & cmp


def filter_amount(tx: DataFrame, threshold: float, inclusive: bool = False) -> DataFrame:
    return tx.filter(amount_above(F.col("amount"), threshold, inclusive))


def filter_event_type(auth: DataFrame, event_type: str) -> DataFrame:
    """Exact, case-sensitive match; a null type never matches."""
    return auth.filter(F.col("event_type") == F.lit(event_type))


def strictly_before(*times: Column) -> Column:
    """``t1 < t2 < ... < tn`` with every time present (null means not seen)."""
    cond = F.lit(True)
    for t in times:
        cond = cond & t.isNotNull()
    for a, b in zip(times, times[1:]):
        cond = cond & (a < b)
    return cond


def on_map(lat: Column, lon: Column) -> Column:
    """Both coordinates present and numeric, so the point can be drawn."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


def window_start(ts: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[k*size, (k+1)*size)`` holding ``ts``."""
    return ts - F.pmod(ts, F.lit(size_ms).cast("bigint"))


def filter_before(df: DataFrame, *time_cols: str) -> DataFrame:
    """Rows whose named times are all present and strictly increasing (``t1 < t2 < ...``)."""
    return df.filter(strictly_before(*[F.col(c) for c in time_cols]))


def filter_windows(windows: DataFrame, min_count: int, max_balance: float | None = None) -> DataFrame:
    """HAVING on window aggregates: count at least ``min_count`` and, if given, balance below ``max_balance``."""
    cond = F.col("transactions") >= F.lit(min_count)
    if max_balance is not None:
        cond = cond & (F.col("balance") < F.lit(max_balance))
    return windows.filter(cond)
