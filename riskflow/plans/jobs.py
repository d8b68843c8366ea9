"""Batch jobs over a deployment's stored tables.

Every job takes the Spark session and the folder holding the tables
(``bank_transactions``, ``auth_events``, ``profile_changelog``,
``client_files``, ``raw_records``, ``alert_log``) and returns a DataFrame;
nothing is collected.  Jobs that must persist state or alerts write under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import settings as S
from riskflow.functions.alerts import build_alerts, window_label
from riskflow.operators import joins, lateness, sequences, travel, windows
from riskflow.plans import detectors, evidence, incremental, nightly, reports, thresholds
from riskflow.session import run_folder
from riskflow.sources import decode, profiles, sinks, tables

# Arrival time that splits the two incremental runs: 2024-05-20T00:00:00Z.
INCREMENTAL_CUTOFF_MS = 1716163200000


def _tx(spark, folder):
    return tables.transactions(spark, folder)


def _auth(spark, folder):
    return tables.auth_events(spark, folder)


def _profiles(spark, folder):
    """The current profiles as a saved table: a join to it can split a busy user, one to an aggregate can't."""
    return _saved(spark, "current_profiles", profiles.current_profiles(tables.profile_changelog(spark, folder)))


def _alert_table(spark: SparkSession, job: str, alerts: DataFrame, alert_table: str | None) -> DataFrame:
    """Append a rule's alerts to the named alert table, by default a new one, and return that table."""
    path = alert_table or run_folder(spark, job)
    sinks.append_alerts(alerts, path)
    return spark.read.parquet(path)


def _saved(spark: SparkSession, job: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a job's table under this run's folder and return it as stored."""
    path = run_folder(spark, job)
    sinks.write_table(df, path, partition_by=partition_by)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)


# Rules -------------------------------------------------------------------

def high_amount_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """HIGH alert for every transaction above 50,000."""
    return _alert_table(spark, "high_amount_alerts", detectors.detect_high_amount(_tx(spark, folder)), alert_table)


def burst_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """MEDIUM alert per user and 5-minute window holding at least 5 transactions."""
    return _alert_table(spark, "burst_alerts", detectors.detect_burst(_tx(spark, folder)), alert_table)


def unknown_device_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """MEDIUM alert per auth event from a device outside the current trusted list."""
    return _alert_table(spark, "unknown_device_alerts", detectors.detect_unknown_device(_auth(spark, folder), _profiles(spark, folder)), alert_table)


def password_change_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """LOW alert per password change."""
    return _alert_table(spark, "password_change_alerts", detectors.detect_password_change(_auth(spark, folder)), alert_table)


def account_takeover_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """CRITICAL alert for large transactions after a password change that followed the last login."""
    return _alert_table(spark, "account_takeover_alerts", detectors.detect_account_takeover(_tx(spark, folder), _auth(spark, folder)), alert_table)


def emptying_account_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """HIGH alert per sliding 10-minute window with >= 3 transactions and balance below -1,000."""
    return _alert_table(spark, "emptying_account_alerts", detectors.detect_emptying_account(_tx(spark, folder)), alert_table)


def emptying_account_alerts_trailing(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """The emptying rule over trailing windows only (windows ending at a transaction)."""
    return _alert_table(spark, "emptying_account_alerts_trailing", detectors.detect_emptying_account(_tx(spark, folder), windows="trailing"), alert_table)


def faraway_login_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """HIGH alert when consecutive logins imply travel above 900 km/h."""
    return _alert_table(spark, "faraway_login_alerts", detectors.detect_faraway_login(_auth(spark, folder)), alert_table)


def faraway_login_alerts_legacy(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """The impossible-travel rule in the legacy speed unit (km per ms / 3600)."""
    return _alert_table(spark, "faraway_login_alerts_legacy", detectors.detect_faraway_login(_auth(spark, folder), legacy_speed=True), alert_table)


def all_alerts(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """All seven rules over stored history, into one alert table."""
    return _alert_table(spark, "all_alerts", detectors.all_alerts(_tx(spark, folder), _auth(spark, folder), _profiles(spark, folder)), alert_table)


def user_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user review summary of the alerts all seven rules raise."""
    alerts = detectors.all_alerts(_tx(spark, folder), _auth(spark, folder), _profiles(spark, folder))
    return reports.user_alert_summary(alerts)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and users of five rules with half, all and twice their limits."""
    return thresholds.threshold_sweep(_tx(spark, folder), _auth(spark, folder))


def nightly_alert_runs(spark: SparkSession, folder: str, alert_table: str | None = None) -> DataFrame:
    """One run per day of arrivals, each appending its new alerts to ``alert_table`` (by default a new table)."""
    tx, auth, changes = _tx(spark, folder), _auth(spark, folder), tables.profile_changelog(spark, folder)
    tx, auth = nightly.by_arrival_day(tx, detectors.TX_COLUMNS), nightly.by_arrival_day(auth, detectors.AUTH_COLUMNS)
    path = alert_table or run_folder(spark, "nightly_alert_runs")
    days = tx.select(F.col(nightly.ARRIVAL_DAY).alias("day")).union(auth.select(nightly.ARRIVAL_DAY)).distinct()
    for n, (day,) in enumerate(days.filter("day IS NOT NULL").orderBy("day").toLocalIterator()):
        known = profiles.current_profiles(changes.filter(nightly.arrival_date() <= F.lit(day)))
        nightly.nightly_run(tx, auth, _saved(spark, "nightly_profiles", known), day, path, resumed=n > 0)
    return spark.read.parquet(path)


def alert_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions and auth events behind every alert of the seven rules."""
    return evidence.alert_evidence(_tx(spark, folder), _auth(spark, folder), _profiles(spark, folder))


def alert_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored alerts against those that the rules raise: how many are missing or too many."""
    records = (_tx(spark, folder).select(*detectors.TX_COLUMNS), _auth(spark, folder).select(*detectors.AUTH_COLUMNS))
    tx, auth = (_saved(spark, "records_once", evidence.without_copies(rows)) for rows in records)
    large = _saved(spark, "large_payments", detectors.large_payments(tx))
    return evidence.alert_reconciliation(tx, auth, _profiles(spark, folder), tables.alert_log(spark, folder), large)


# Operators under the rules -------------------------------------------------

def user_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per user and epoch-aligned 5-minute window."""
    return windows.tumbling_count(_tx(spark, folder), S.BURST_WINDOW_MS).select(
        "user_id", "window_start", "window_end", "transactions"
    )


def window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute window count right after each transaction arrived."""
    return windows.window_updates(_tx(spark, folder), S.BURST_WINDOW_MS).select(
        "user_id", "transaction_id", "partition", "offset", "timestamp", "window_start", "running_count"
    )


def burst_alert_updates(spark: SparkSession, folder: str) -> DataFrame:
    """A burst alert on every window update whose count reaches 5 (no suppression)."""
    ups = windows.window_updates(_tx(spark, folder), S.BURST_WINDOW_MS)
    hits = ups.filter(F.col("running_count") >= F.lit(S.BURST_MIN_COUNT)).withColumnRenamed("running_count", "transactions")
    desc = F.format_string(f"%d transactions in {window_label(S.BURST_WINDOW_MS)} window by user %s",
                           F.col("transactions"), F.col("user_id"))
    return build_alerts(
        hits, alert_type=S.TRANSACTION_BURST, severity="MEDIUM", account=F.col("user_id"), description=desc,
        id_parts=["user_id", "window_start", "transactions"], timestamp=F.col("timestamp"),
        extra=[F.col("window_start"), F.col("transactions").alias("running_count")],
    )


def sliding_outflow_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every sliding 10-minute window per user with count, balance and last account."""
    return windows.sliding_outflow(_tx(spark, folder), S.EMPTYING_WINDOW_MS)


def auth_state_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: login and password change seen, and when last."""
    return sequences.auth_state(_auth(spark, folder))


def last_two_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest login and the one before it."""
    return sequences.last_two_logins(_auth(spark, folder))


def consecutive_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Every login paired with the same user's previous login."""
    return sequences.consecutive_logins(_auth(spark, folder)).select(
        "user_id", "event_id", "timestamp", "partition", "offset",
        "previous_event_id", "previous_timestamp", "previous_latitude", "previous_longitude",
    )


def parallel_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of logins at most ten seconds apart that show several devices of one user."""
    return sequences.parallel_logins(_auth(spark, folder))


def travel_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, elapsed time and speed between consecutive logins."""
    return travel.travel_legs(sequences.consecutive_logins(_auth(spark, folder))).select(
        "user_id", "event_id", "previous_event_id", "timestamp", "elapsed_ms", "distance_km", "speed_kmh", "legacy_speed"
    )


def asof_auth_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its user's login and password-change state at that moment."""
    tx = _tx(spark, folder).select("transaction_id", "partition", "offset", "user_id", "timestamp", "amount")
    state = sequences.asof_auth_state(tx, _auth(spark, folder))
    return state.filter(F.col("auth_seen") > 0).select(
        "transaction_id", "partition", "offset", "user_id", "timestamp", "amount", "last_login", "last_password_change"
    )


def profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Auth events joined to the current profile, with whether the device is trusted."""
    joined = joins.lookup_profile(_auth(spark, folder), _profiles(spark, folder))
    return joined.select("event_id", "partition", "offset", "user_id", "device_id", "trusted_devices", "home_ip", "device_trusted")


def untrusted_device_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions from a device outside the user's current trusted list."""
    hits = joins.untrusted_devices(_tx(spark, folder), _profiles(spark, folder))
    return hits.select("transaction_id", "partition", "offset", "user_id", "account_id", "device_id", "amount", "timestamp")


def users_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Users seen in events with no current profile."""
    return reports.users_without_profile(_tx(spark, folder), _auth(spark, folder), _profiles(spark, folder))


def late_burst_records(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that arrived after their 5-minute window closed (no grace)."""
    return lateness.late_events(_tx(spark, folder), S.BURST_WINDOW_MS, 0, windows="tumbling")


def late_emptying_records(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that arrived after all their 10-minute sliding windows closed (2 min grace)."""
    return lateness.late_events(_tx(spark, folder), S.EMPTYING_WINDOW_MS, S.EMPTYING_GRACE_MS, windows="sliding")


# Ingest and export ------------------------------------------------------------

def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded transaction records of the raw topic."""
    return decode.read_transactions(tables.raw_records(spark, folder))


def read_auth_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded auth-event records of the raw topic."""
    return decode.read_auth_events(tables.raw_records(spark, folder))


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded alerts replayed from the alert topic's earliest offset."""
    return decode.read_alerts(tables.raw_records(spark, folder))


def reject_malformed(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Raw records that fail to decode, with the reason."""
    return _saved(spark, "reject_malformed", decode.reject_malformed(tables.raw_records(spark, folder), strict))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per topic and reason, with each topic's record count."""
    return decode.reject_summary(tables.raw_records(spark, folder))


def read_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current profile per user, deletions honoured."""
    return _saved(spark, "read_profile_table", _profiles(spark, folder))


def profile_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile version with the arrival times it was current between."""
    return _saved(spark, "profile_versions", profiles.profile_versions(tables.profile_changelog(spark, folder)))


def load_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Client entries of the exported files, absent coordinates as 0.0."""
    return profiles.load_clients(tables.client_files(spark, folder)).drop("entry")


def validate_client_files(spark: SparkSession, folder: str) -> DataFrame:
    """Exported files whose declared count disagrees with their list."""
    return profiles.validate_client_files(tables.client_files(spark, folder))


def upsert_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Client files merged with the changelog; changelog updates and deletions win."""
    return _saved(spark, "upsert_profiles", profiles.upsert_profiles(tables.client_files(spark, folder), tables.profile_changelog(spark, folder)))


def publish_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded client profiles as keyed camelCase JSON for the profile topic."""
    return _saved(spark, "publish_profiles", sinks.publish_profiles(profiles.load_clients(tables.client_files(spark, folder))))


def ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions and auth events as keyed camelCase JSON, routed to their topics."""
    return _saved(spark, "ingest_events", sinks.ingest_events(_tx(spark, folder), _auth(spark, folder)), partition_by="topic")


def write_alerts(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    """Append the stored alerts as keyed JSON to the topic's folder, by default a new one, and return its records."""
    path = topic or run_folder(spark, "write_alerts")
    sinks.write_alerts(tables.alert_log(spark, folder), path)
    return spark.read.parquet(path)


# Dashboard reports ------------------------------------------------------------

def geo_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.geo_alerts(tables.alert_log(spark, folder))


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alert_feed(tables.alert_log(spark, folder))


def severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.severity_counts(tables.alert_log(spark, folder))


def alert_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.alert_total(tables.alert_log(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_alerts(tables.alert_log(spark, folder))


def dashboard_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_snapshot(tables.alert_log(spark, folder))


def daily_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_alert_counts(tables.alert_log(spark, folder))


def dedup_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _saved(spark, "dedup_alerts", reports.dedup_alerts(tables.alert_log(spark, folder)))


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dedup_transactions(_tx(spark, folder))


# Incremental runs ---------------------------------------------------------------

def incremental_account_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Takeover in two arrival-time batches, the second resuming from saved state."""
    return incremental.incremental_account_takeover(
        spark, _tx(spark, folder), _auth(spark, folder), INCREMENTAL_CUTOFF_MS, run_folder(spark, "incremental_takeover")
    )


def incremental_faraway_login(spark: SparkSession, folder: str) -> DataFrame:
    """Impossible travel in two arrival-time batches, the second resuming from each last login."""
    return incremental.incremental_faraway_login(
        spark, _auth(spark, folder), INCREMENTAL_CUTOFF_MS, run_folder(spark, "incremental_faraway")
    )
