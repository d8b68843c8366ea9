"""Per-user event sequences: auth state, as-of state, consecutive logins.

All ordered work goes through ``prefix_scan`` with a time bucket, so a busy
user's rows are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.operators.scan import prefix_scan, time_bucket
from riskflow.settings import BUSY_ROWS, LOGIN, PASSWORD_CHANGE_EVENT, SCAN_BUCKET_MS


def auth_state(auth: DataFrame) -> DataFrame:
    """Per user: whether a login and a password change were seen, and when last.

    Any auth event creates the user's row; only exact ``login`` and
    ``password_change`` types fill it.
    """
    et = F.col("event_type")
    is_login = et == F.lit(LOGIN)
    is_pw = et == F.lit(PASSWORD_CHANGE_EVENT)
    return auth.groupBy("user_id").agg(
        F.coalesce(F.bool_or(is_login), F.lit(False)).alias("login_seen"),
        F.max(F.when(is_login, F.col("timestamp"))).alias("last_login"),
        F.coalesce(F.bool_or(is_pw), F.lit(False)).alias("password_change_seen"),
        F.max(F.when(is_pw, F.col("timestamp"))).alias("last_password_change"),
    )


def asof_auth_state(tx: DataFrame, auth: DataFrame, bucket_ms: int = SCAN_BUCKET_MS, busy_rows: int = BUSY_ROWS,
                    busy: list[int] | None = None) -> DataFrame:
    """Each transaction with its user's auth state as of its payload time.

    Returns every transaction column plus ``last_login`` and
    ``last_password_change`` (latest such auth time <= the transaction's,
    auth events counting as earlier at equal times) and ``auth_seen`` (the
    number of auth events of any type up to then).  This is an as-of join
    written as a tagged union and a running maximum.
    """
    et = F.col("event_type")
    a = auth.select(
        "user_id",
        F.col("timestamp").alias("_ts"),
        F.lit(0).alias("_kind"),
        F.when(et == F.lit(LOGIN), F.col("timestamp")).alias("_login"),
        F.when(et == F.lit(PASSWORD_CHANGE_EVENT), F.col("timestamp")).alias("_pw"),
    )
    t = tx.select("*", F.col("timestamp").alias("_ts"), F.lit(1).alias("_kind"))
    merged = t.unionByName(a, allowMissingColumns=True)
    scanned = prefix_scan(
        merged, ["user_id"], time_bucket(F.col("_ts"), bucket_ms), ["_ts", "_kind"],
        [
            ("last_login", "max", F.col("_login")),
            ("last_password_change", "max", F.col("_pw")),
            ("auth_seen", "sum", F.when(F.col("_kind") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")),
        ],
        busy_rows=busy_rows, busy=busy,
    )
    return scanned.filter(F.col("_kind") == 1).drop("_ts", "_kind", "_login", "_pw")


def logins(auth: DataFrame) -> DataFrame:
    return auth.filter(F.col("event_type") == F.lit(LOGIN))


def consecutive_logins(auth: DataFrame, bucket_ms: int = SCAN_BUCKET_MS, busy_rows: int = BUSY_ROWS,
                       busy: list[int] | None = None) -> DataFrame:
    """Pair every login with the same user's previous login by (timestamp, offset).

    Copies (equal timestamp and offset) count as separate, adjacent logins.
    Adds ``previous_*`` columns (null for a user's first login), the login's
    own coordinates and ``_pos``, a tie-breaker among copies.
    """
    rows = logins(auth).select("user_id", "event_id", "timestamp", "partition", "offset", "latitude", "longitude")
    prev = F.struct(
        F.col("event_id").alias("event_id"),
        F.col("timestamp").alias("timestamp"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("latitude").alias("latitude"),
        F.col("longitude").alias("longitude"),
    )
    scanned = prefix_scan(
        rows, ["user_id"], time_bucket(F.col("timestamp"), bucket_ms), ["timestamp", "offset"],
        [("_prev", "last", prev)], frame="exclusive", position="_pos", busy_rows=busy_rows, busy=busy,
    )
    return scanned.select(
        "user_id", "event_id", "timestamp", "partition", "offset", "latitude", "longitude",
        F.col("_prev.event_id").alias("previous_event_id"),
        F.col("_prev.timestamp").alias("previous_timestamp"),
        F.col("_prev.partition").alias("previous_partition"),
        F.col("_prev.offset").alias("previous_offset"),
        F.col("_prev.latitude").alias("previous_latitude"),
        F.col("_prev.longitude").alias("previous_longitude"),
        "_pos",
    )


def last_two_logins(auth: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Each user's latest login and the one before it (null if there is none)."""
    pairs = consecutive_logins(auth, bucket_ms)
    row = F.struct(
        "event_id", "timestamp", "latitude", "longitude",
        "previous_event_id", "previous_timestamp", "previous_latitude", "previous_longitude",
    )
    last = pairs.groupBy("user_id").agg(F.max_by(row, F.struct("timestamp", "offset", "_pos")).alias("r"))
    return last.select(
        "user_id",
        F.col("r.event_id").alias("current_event_id"),
        F.col("r.timestamp").alias("current_timestamp"),
        F.col("r.latitude").alias("current_latitude"),
        F.col("r.longitude").alias("current_longitude"),
        F.col("r.previous_event_id").alias("previous_event_id"),
        F.col("r.previous_timestamp").alias("previous_timestamp"),
        F.col("r.previous_latitude").alias("previous_latitude"),
        F.col("r.previous_longitude").alias("previous_longitude"),
    )


def parallel_logins(auth: DataFrame, gap_ms: int = 10_000) -> DataFrame:
    """Sessions of a user's logins, each at most ``gap_ms`` after the one before, that show at least two devices.

    Logins without a device keep a session going and count in ``logins``; repeated rows count as often as they occur.
    Sessions are aggregated before and after the shuffle, so a busy user's rows never meet in one task unmerged.
    """
    # a session window ends before its gap is over, and times are whole milliseconds
    session = F.session_window(F.timestamp_millis("timestamp"), f"{gap_ms + 1} milliseconds")
    sessions = auth.filter(F.col("event_type") == "login").groupBy("user_id", session).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("logins"),
        F.size(F.collect_set("device_id")).cast("long").alias("devices"),
    )
    return sessions.filter("devices >= 2").drop("session_window")
