"""Dashboard and review reports over stored alerts, and history clean-up.

Everything here is a grouped aggregate (partial aggregation, skew-safe), a
filter, or a bounded top-n; nothing gathers a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.predicates import on_map
from riskflow.schemas import ALERT_COLUMNS
from riskflow.settings import SEVERITIES

FEED_SEPARATOR = " · "


def geo_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts that can be drawn on the map: both coordinates present and not NaN."""
    return alerts.filter(on_map(F.col("latitude"), F.col("longitude"))).select(*ALERT_COLUMNS)


def clock_time(ts_ms) -> F.Column:
    """UTC 'HH:mm:ss' of an epoch-millisecond time, independent of the session zone."""
    secs = F.pmod(F.floor(ts_ms / F.lit(1000)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60)))


def alert_feed(alerts: DataFrame) -> DataFrame:
    """Feed entries: clock time and a 'user: … · account: …' line.

    The account shows only when it is non-empty and differs from the user.
    """
    user, account = F.col("user_id"), F.col("account_id")
    user_part = F.when(user.isNotNull() & (user != F.lit("")), F.concat(F.lit("user: "), user))
    account_part = F.when(
        account.isNotNull() & (account != F.lit("")) & ~account.eqNullSafe(user), F.concat(F.lit("account: "), account)
    )
    meta = F.concat_ws(FEED_SEPARATOR, user_part, account_part)
    return alerts.select(
        "alert_id", "severity", "alert_type", "description", "timestamp",
        clock_time(F.col("timestamp")).alias("time_text"),
        F.when(meta != F.lit(""), meta).alias("meta"),
    )


def severity_counts(alerts: DataFrame) -> DataFrame:
    """Count per dashboard severity (exact match), zeros included, in severity order."""
    counts = alerts.agg(*[F.count_if(F.col("severity") == F.lit(s)).alias(s) for s in SEVERITIES])
    stack = ", ".join(f"'{s}', `{s}`" for s in SEVERITIES)
    return counts.selectExpr(f"stack({len(SEVERITIES)}, {stack}) AS (severity, alerts)")


def alert_total(alerts: DataFrame, since: int | None = None) -> DataFrame:
    """Number of alerts with timestamp >= ``since`` (all when ``since`` is None)."""
    rows = alerts if since is None else alerts.filter(F.col("timestamp") >= F.lit(since))
    return rows.agg(F.count(F.lit(1)).alias("total"))


def recent_alerts(alerts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest alerts, ranked from 1 (timestamp descending, then alert id).

    Sort plus limit plans as a per-partition top-n and a merge of n rows per
    partition, so only n rows ever meet in one task.
    """
    order = [F.col("timestamp").desc_nulls_last(), F.col("alert_id").asc_nulls_last()]
    top = alerts.select(*ALERT_COLUMNS).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *ALERT_COLUMNS)


def dashboard_snapshot(alerts: DataFrame) -> DataFrame:
    """The summary panel: total, one count per severity, points on the map, newest time."""
    sev = F.col("severity")
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(sev == F.lit(s)).alias(s.lower()) for s in SEVERITIES],
        F.count_if(on_map(F.col("latitude"), F.col("longitude"))).alias("on_map"),
        F.max("timestamp").alias("newest"),
    )


def utc_day(ts_ms) -> F.Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(86_400_000)).cast("int"))


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct alert ids per UTC day and rule."""
    return alerts.groupBy(utc_day(F.col("timestamp")).alias("day"), "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("alert_id").alias("distinct_alerts")
    )


def user_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per user: alert count by severity, number of rules fired, first and last alert time."""
    sev = F.col("severity")
    return alerts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(sev == F.lit(s)).alias(s.lower()) for s in SEVERITIES],
        F.count_distinct("alert_type").alias("rules"),
        F.min("timestamp").alias("first_alert"),
        F.max("timestamp").alias("last_alert"),
    )


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert id; rows sharing an id are re-delivered copies."""
    return alerts.select(*ALERT_COLUMNS).dropDuplicates(["alert_id"])


def dedup_transactions(tx: DataFrame) -> DataFrame:
    """Each transaction id's first record by (partition, offset), dropping retries and copies."""
    cols = [c for c in tx.columns]
    first = tx.groupBy("transaction_id").agg(
        F.min_by(F.struct(*cols), F.struct("partition", "offset")).alias("r")
    )
    return first.select("r.*")


def users_without_profile(tx: DataFrame, auth: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users seen in events who have no current profile, with their event counts."""
    t = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"))
    a = auth.groupBy("user_id").agg(F.count(F.lit(1)).alias("auth_events"))
    seen = t.join(a, "user_id", "full_outer")
    missing = seen.join(profiles.select("user_id"), "user_id", "left_anti")
    return missing.select(
        "user_id",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("auth_events"), F.lit(0)).cast("bigint").alias("auth_events"),
    )
