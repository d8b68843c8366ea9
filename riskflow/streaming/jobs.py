"""Streaming jobs over a deployment's stored tables.

Each job replays the stored tables as feeds in arrival order (see
``replay``), runs its streaming queries with checkpoints under the session's
shared folder, and returns the final content of its sink as a DataFrame.
The same query builders run unchanged against a Kafka source in production.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import settings as S
from riskflow.plans import detectors, reports
from riskflow.plans.nightly import arrival_date
from riskflow.schemas import ALERT_COLUMNS, TRANSACTION_SCHEMA
from riskflow.session import run_folder
from riskflow.sources import decode, sinks, tables
from riskflow.streaming import rules, service, user_state
from riskflow.streaming.late_records import late_records, start_late_records
from riskflow.streaming.profile_table import ProfileTable
from riskflow.streaming.replay import Replay, drive
from riskflow.streaming.sinks import BATCH, batch_sink, file_sink, latest_per_key, latest_snapshot, read_batch, read_batches, write_batch

#: What the stream of late records lists, over a whole table whose partitions arrive in offset order.
LATE_RECORDS_SQL = """
WITH s AS (
  SELECT *, max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM bank_transactions
), w AS (
  SELECT *, 'TRANSACTION_BURST' AS alert_type, "timestamp" - ((("timestamp" % 300000) + 300000) % 300000) + 300000 AS window_end, window_end AS closed FROM s
  UNION ALL
  SELECT *, 'EMPTYING_ACCOUNT', "timestamp" + 600000, "timestamp" + 720001 FROM s
)
SELECT alert_type, transaction_id, user_id, "timestamp", "partition", "offset", window_end, stream_time FROM w WHERE closed <= stream_time
"""

#: How the takeover state changes from one day of arrivals to the next.
STATE_CHANGES_SQL = """
WITH d AS (
  SELECT user_id, CAST(record_time AS DATE) AS state_date, max("timestamp") FILTER (event_type = 'login') AS l,
         max("timestamp") FILTER (event_type = 'password_change') AS p
  FROM auth_events GROUP BY ALL
), s AS (
  SELECT user_id, state_date, max(l) OVER w AS last_login, max(p) OVER w AS last_password_change
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY state_date)
)
SELECT * FROM s WINDOW w AS (PARTITION BY user_id ORDER BY state_date)
QUALIFY row_number() OVER w = 1 OR last_login IS DISTINCT FROM lag(last_login) OVER w OR last_password_change IS DISTINCT FROM lag(last_password_change) OVER w
"""

#: Feeds are replayed in at least this many slices, and in slices of about this many rows at most.
SLICES = 4
SLICE_ROWS = 5_000_000


class StreamRun:
    """Folders of one streaming run: replayed feeds, checkpoints and sinks."""

    def __init__(self, spark: SparkSession, job: str, feeds: dict[str, DataFrame], order_col: str = "record_time",
                 slices: int | None = None, bounds: list[int] | None = None):
        if slices is None and bounds is None:
            slices = max(SLICES, *(-(-feed.count() // SLICE_ROWS) for feed in feeds.values()))
        self.spark = spark
        self.root = run_folder(spark, job)
        self.replay = Replay(spark, f"{self.root}/replay", feeds, slices, order_col, bounds)

    def stream(self, name: str) -> DataFrame:
        return self.replay.stream(name)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def sink(self, name: str) -> str:
        return f"{self.root}/sinks/{name}"


def _feeds(spark, folder, *names):
    return {n: tables.table(spark, folder, n) for n in names}


# Rule writers: each returns (writer factory, reader of its final alerts) ------------

def _high_amount(run):
    path = run.sink("high_amount")
    make = file_sink(detectors.detect_high_amount(run.stream(tables.TRANSACTIONS)), path, run.checkpoint("high_amount"))
    return make, lambda: run.spark.read.parquet(path)


def _password_change(run):
    path = run.sink("password_change")
    make = file_sink(detectors.detect_password_change(run.stream(tables.AUTH_EVENTS)), path, run.checkpoint("password_change"))
    return make, lambda: run.spark.read.parquet(path)


def _burst(run, grace_ms: int = 0):
    path = run.sink("burst")
    updates = rules.burst_window_updates(run.stream(tables.TRANSACTIONS), S.BURST_WINDOW_MS, grace_ms)
    make = batch_sink(updates, path, run.checkpoint("burst"), mode="update", transform=lambda b, _: service.burst_alerts(b))

    def final():
        rows = read_batches(run.spark, path)
        return latest_per_key(rows, ["user_id", "window_start"]).select(*ALERT_COLUMNS, "window_start")

    return make, final


def _account_takeover(run):
    path, checkpoint = run.sink("account_takeover"), run.checkpoint("account_takeover")
    events = rules.takeover_events(run.stream(tables.TRANSACTIONS), run.stream(tables.AUTH_EVENTS))
    make = batch_sink(events, path, checkpoint, transform=user_state.takeover_rule(f"{checkpoint}/users"))
    return make, lambda: read_batches(run.spark, path).select(*ALERT_COLUMNS)


def _faraway_login(run):
    path, checkpoint = run.sink("faraway_login"), run.checkpoint("faraway_login")
    events = run.stream(tables.AUTH_EVENTS).select(*user_state.FARAWAY_INPUT)
    make = batch_sink(events, path, checkpoint, transform=user_state.faraway_rule(f"{checkpoint}/users"))
    return make, lambda: read_batches(run.spark, path).select(*ALERT_COLUMNS)


def _emptying(run, windows: str = "all"):
    path, checkpoint = run.sink("emptying_account"), run.checkpoint("emptying_account")
    payments = run.stream(tables.TRANSACTIONS).select(*user_state.EMPTYING_INPUT)
    make = batch_sink(payments, path, checkpoint, transform=user_state.emptying_rule(f"{checkpoint}/recent", windows=windows))

    def final():
        latest = latest_per_key(read_batches(run.spark, path), ["user_id", "window_start"])
        return detectors.emptying_alerts(latest, S.EMPTYING_MIN_COUNT, S.EMPTYING_MAX_BALANCE, keep_window=True)

    return make, final


def _profile_table(run):
    """The current profiles, maintained from the changelog stream."""
    table = ProfileTable(run.sink("profile_table"))

    def make():
        changes = run.stream(tables.PROFILE_CHANGELOG).writeStream
        return changes.foreachBatch(table.upsert).option("checkpointLocation", run.checkpoint("profile_table"))

    return make, table.current


def _unknown_device(run, current_profiles):
    path = run.sink("unknown_device")

    def judge(batch: DataFrame, batch_id: int) -> DataFrame:
        prof = current_profiles(batch.sparkSession)
        if prof is None:
            return detectors.detect_password_change(batch.limit(0))
        return detectors.detect_unknown_device(batch, prof)

    make = batch_sink(run.stream(tables.AUTH_EVENTS), path, run.checkpoint("unknown_device"), transform=judge)
    return make, lambda: read_batches(run.spark, path).select(*ALERT_COLUMNS)


# Jobs ---------------------------------------------------------------------------------

def stream_high_amount(spark: SparkSession, folder: str) -> DataFrame:
    """High-value rule on the transaction stream; exactly-once alerts across restarts."""
    run = StreamRun(spark, "stream_high_amount", _feeds(spark, folder, tables.TRANSACTIONS))
    make, final = _high_amount(run)
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return final()


def stream_password_change(spark: SparkSession, folder: str) -> DataFrame:
    """Password-change rule on the auth stream."""
    run = StreamRun(spark, "stream_password_change", _feeds(spark, folder, tables.AUTH_EVENTS))
    make, final = _password_change(run)
    drive(run.replay, [([tables.AUTH_EVENTS], [make])])
    return final()


def stream_burst(spark: SparkSession, folder: str) -> DataFrame:
    """Burst rule with a zero-grace watermark; the final version of each window's alert."""
    run = StreamRun(spark, "stream_burst", _feeds(spark, folder, tables.TRANSACTIONS))
    make, final = _burst(run)
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return final()


def stream_burst_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Every burst alert as emitted: one per updated window and micro-batch, never suppressed."""
    run = StreamRun(spark, "stream_burst_updates", _feeds(spark, folder, tables.TRANSACTIONS))
    make, _ = _burst(run)
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return read_batches(spark, run.sink("burst")).withColumnRenamed("batch_id", "emitted_in_batch")


def stream_emptying_account(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window emptying rule with 2 minutes of grace; final version per window."""
    run = StreamRun(spark, "stream_emptying_account", _feeds(spark, folder, tables.TRANSACTIONS))
    make, final = _emptying(run)
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return final()


def stream_emptying_account_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming emptying rule over trailing windows only (windows ending at a transaction)."""
    run = StreamRun(spark, "stream_emptying_account_trailing", _feeds(spark, folder, tables.TRANSACTIONS))
    make, final = _emptying(run, windows="trailing")
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return final()


def stream_window_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-minute window counts as the stream updates them: one row per updated window and micro-batch."""
    run = StreamRun(spark, "stream_window_updates", _feeds(spark, folder, tables.TRANSACTIONS))
    path = run.sink("window_counts")
    updates = rules.burst_window_updates(run.stream(tables.TRANSACTIONS), S.BURST_WINDOW_MS, 0)
    make = batch_sink(updates, path, run.checkpoint("window_counts"), mode="update")
    drive(run.replay, [([tables.TRANSACTIONS], [make])])
    return read_batches(spark, path).withColumnRenamed("batch_id", "emitted_in_batch")


def stream_account_takeover(spark: SparkSession, folder: str) -> DataFrame:
    """Takeover rule on both streams with per-user state that never expires."""
    run = StreamRun(spark, "stream_account_takeover", _feeds(spark, folder, tables.TRANSACTIONS, tables.AUTH_EVENTS))
    make, final = _account_takeover(run)
    drive(run.replay, [([tables.TRANSACTIONS, tables.AUTH_EVENTS], [make])])
    return final()


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """A stateful streaming query's keyed state, read from its checkpoint with the ``statestore`` source."""
    return spark.read.format("statestore").option("operatorId", operator_id).load(checkpoint)


def read_takeover_state(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user takeover state kept in a running takeover query's checkpoint.

    Reads what the query saved after it has processed the feeds: one row per
    user with the latest login and password-change times it holds.
    """
    run = StreamRun(spark, "read_takeover_state", _feeds(spark, folder, tables.TRANSACTIONS, tables.AUTH_EVENTS))
    make, _ = _account_takeover(run)
    drive(run.replay, [([tables.TRANSACTIONS, tables.AUTH_EVENTS], [make])])
    state = user_state.takeover_users(f"{run.checkpoint('account_takeover')}/users").current(spark)
    return state.select("user_id", "last_login", "last_password_change")


def takeover_state_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each user's takeover state changed from day to day, as the running query had saved it.

    The query takes in one day of auth events per micro-batch.  A user's
    first row is on the day of their first event of any type; later rows say
    what the state was at the end of a day that changed it.
    """
    auth = tables.auth_events(spark, folder)
    days = [day for (day,) in auth.select(arrival_date().alias("day")).distinct().orderBy("day").toLocalIterator()]
    starts = [int((day - date(1970, 1, 1)).total_seconds()) * 1_000_000 for day in days]
    run = StreamRun(spark, "takeover_state_changes", {tables.AUTH_EVENTS: auth}, bounds=starts[1:])
    events = run.stream(tables.AUTH_EVENTS)
    no_payments = events.where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA])
    judged, users = rules.takeover_events(no_payments, events, every_event=True), f"{run.checkpoint('takeover')}/users"
    drive(run.replay, [([tables.AUTH_EVENTS], [batch_sink(judged, run.sink("alerts"), run.checkpoint("takeover"), transform=user_state.takeover_rule(users))])])
    by_day = Window.partitionBy("user_id").orderBy("state_date")
    changes = user_state.takeover_users(users).changes(spark).select(
        "user_id", F.element_at(F.array(*map(F.lit, days)), F.col(BATCH) + 1).alias("state_date"), "last_login", "last_password_change")
    saved = changes.withColumns({c: F.max(c).over(by_day) for c in ("last_login", "last_password_change")})
    both = F.struct("last_login", "last_password_change")
    return saved.withColumn("before", F.lag(both).over(by_day)).where(~both.eqNullSafe(F.col("before"))).drop("before")


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that came too late for the live burst or emptying rule, with the rule that dropped them."""
    run = StreamRun(spark, "stream_late_records", _feeds(spark, folder, tables.TRANSACTIONS), order_col="offset")
    for _ in run.replay.each_slice():
        start_late_records(run.stream(tables.TRANSACTIONS), run.sink("late"), run.checkpoint("late"), {"availableNow": True}).awaitTermination()
    return late_records(spark, run.sink("late"))


def stream_faraway_login(spark: SparkSession, folder: str) -> DataFrame:
    """Impossible-travel rule on the auth stream, remembering each user's last login."""
    run = StreamRun(spark, "stream_faraway_login", _feeds(spark, folder, tables.AUTH_EVENTS))
    make, final = _faraway_login(run)
    drive(run.replay, [([tables.AUTH_EVENTS], [make])])
    return final()


def stream_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current profile table maintained from the changelog stream (upserts and deletions)."""
    run = StreamRun(spark, "stream_profile_table", _feeds(spark, folder, tables.PROFILE_CHANGELOG))
    make, current = _profile_table(run)
    drive(run.replay, [([tables.PROFILE_CHANGELOG], [make])])
    return current(spark)


def stream_unknown_device(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown-device rule on the auth stream against the profile table as it changes."""
    run = StreamRun(spark, "stream_unknown_device", _feeds(spark, folder, tables.PROFILE_CHANGELOG, tables.AUTH_EVENTS))
    profile_make, current = _profile_table(run)
    make, final = _unknown_device(run, current)
    drive(run.replay, [([tables.PROFILE_CHANGELOG], [profile_make]), ([tables.AUTH_EVENTS], [make])])
    return final()


def stream_all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All seven rules as one service into one alert table, stopped and resumed after every slice of the feeds."""
    feeds = _feeds(spark, folder, tables.PROFILE_CHANGELOG, tables.TRANSACTIONS, tables.AUTH_EVENTS)
    run = StreamRun(spark, "stream_all_alerts", feeds)
    for _ in run.replay.each_slice():
        service.start_rules(
            run.stream(tables.TRANSACTIONS), run.stream(tables.AUTH_EVENTS), run.stream(tables.PROFILE_CHANGELOG),
            run.sink("alerts"), run.checkpoint("rules"), trigger={"availableNow": True},
        ).wait()
    return service.current_alerts(spark, run.sink("alerts"))


def stream_read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the alert topic from its earliest offset, handing each batch to the feed."""
    run = StreamRun(spark, "stream_read_alerts", _feeds(spark, folder, tables.RAW_RECORDS))
    decoded_path, feed_path = run.sink("alerts"), run.sink("feed")

    def hand_over(batch: DataFrame, batch_id: int) -> DataFrame:
        alerts = decode.read_alerts(batch)
        write_batch(reports.alert_feed(alerts), feed_path, batch_id)
        return alerts

    make = batch_sink(run.stream(tables.RAW_RECORDS), decoded_path, run.checkpoint("alerts"), transform=hand_over)
    drive(run.replay, [([tables.RAW_RECORDS], [make])])
    return read_batches(spark, decoded_path).drop("batch_id")


def stream_reject_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine undecodable raw records while decoded records flow on to their own folders."""
    run = StreamRun(spark, "stream_reject_malformed", _feeds(spark, folder, tables.RAW_RECORDS))
    quarantine = run.sink("quarantine")
    readers = (("transactions", decode.read_transactions), ("auth_events", decode.read_auth_events),
               ("alerts", decode.read_alerts))

    def split(batch: DataFrame, batch_id: int) -> None:
        records = decode.decode_records(batch).persist()
        try:
            for name, reader in readers:
                write_batch(reader(records), run.sink(f"decoded/{name}"), batch_id)
            write_batch(decode.reject_malformed(records), quarantine, batch_id)
        finally:
            records.unpersist()

    def make():
        return run.stream(tables.RAW_RECORDS).writeStream.foreachBatch(split) \
            .option("checkpointLocation", run.checkpoint("quarantine"))

    drive(run.replay, [([tables.RAW_RECORDS], [make])])
    return read_batches(spark, quarantine).drop("batch_id")


def stream_ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Route arriving transactions and auth events to per-topic folders as keyed JSON."""
    run = StreamRun(spark, "stream_ingest_events", _feeds(spark, folder, tables.TRANSACTIONS, tables.AUTH_EVENTS))
    path = run.sink("topics")
    records = sinks.ingest_events(run.stream(tables.TRANSACTIONS), run.stream(tables.AUTH_EVENTS))
    make = file_sink(records, path, run.checkpoint("topics"), partition_by="topic")
    drive(run.replay, [([tables.TRANSACTIONS, tables.AUTH_EVENTS], [make])])
    return spark.read.parquet(path).select("topic", "key", "value")


# Dashboard over the alert stream (alerts are replayed in emission-time order) ----------------

def _alert_run(spark, folder, job):
    return StreamRun(spark, job, _feeds(spark, folder, tables.ALERT_LOG), order_col="timestamp")


def stream_alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed entries appended as alerts arrive."""
    run = _alert_run(spark, folder, "stream_alert_feed")
    path = run.sink("feed")
    make = file_sink(reports.alert_feed(run.stream(tables.ALERT_LOG)), path, run.checkpoint("feed"))
    drive(run.replay, [([tables.ALERT_LOG], [make])])
    return spark.read.parquet(path)


def stream_geo_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Map points appended as alerts arrive."""
    run = _alert_run(spark, folder, "stream_geo_alerts")
    path = run.sink("map")
    make = file_sink(reports.geo_alerts(run.stream(tables.ALERT_LOG)), path, run.checkpoint("map"))
    drive(run.replay, [([tables.ALERT_LOG], [make])])
    return spark.read.parquet(path)


def stream_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The four severity counters, complete after every micro-batch."""
    run = _alert_run(spark, folder, "stream_severity_counts")
    path = run.sink("counts")
    sev = F.col("severity")
    totals = run.stream(tables.ALERT_LOG).agg(*[F.count_if(sev == F.lit(s)).alias(s) for s in S.SEVERITIES])
    stack = ", ".join(f"'{s}', `{s}`" for s in S.SEVERITIES)
    make = batch_sink(totals, path, run.checkpoint("counts"), mode="complete",
                      transform=lambda b, _: b.selectExpr(f"stack({len(S.SEVERITIES)}, {stack}) AS (severity, alerts)"))
    drive(run.replay, [([tables.ALERT_LOG], [make])])
    return latest_snapshot(spark, path)


def stream_alert_total(spark: SparkSession, folder: str, since: int | None = None) -> DataFrame:
    """The running alert total since an optional reset time, complete after every micro-batch."""
    run = _alert_run(spark, folder, "stream_alert_total")
    path = run.sink("total")
    make = batch_sink(reports.alert_total(run.stream(tables.ALERT_LOG), since), path, run.checkpoint("total"), mode="complete")
    drive(run.replay, [([tables.ALERT_LOG], [make])])
    return latest_snapshot(spark, path)


def stream_recent_alerts(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The newest ``n`` alerts, replaced after every micro-batch (previous list merged with the batch)."""
    run = _alert_run(spark, folder, "stream_recent_alerts")
    path = run.sink("recent")

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.select(*ALERT_COLUMNS)
        if batch_id > 0:
            rows = rows.unionByName(read_batch(batch.sparkSession, path, batch_id - 1).select(*ALERT_COLUMNS))
        return reports.recent_alerts(rows, n)

    make = batch_sink(run.stream(tables.ALERT_LOG), path, run.checkpoint("recent"), transform=merge)
    drive(run.replay, [([tables.ALERT_LOG], [make])])
    return latest_snapshot(spark, path)
