"""Streaming jobs against batch results over replayed stored tables.

Each replay runs the queries slice by slice with a restart from the
checkpoint after every slice, so these also cover stop-and-resume.
"""

import json
import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskflow.functions.alerts import stable_id
from riskflow.plans import jobs
from riskflow.schemas import ALERT_COLUMNS
from riskflow.sources import tables
from riskflow.streaming import jobs as streams
from tests.compare import spark_rows

SCALE = os.environ.get("STREAM_TEST_SCALE", "sf0.001")

EXACT = [
    ("stream_high_amount", "high_amount_alerts"),
    ("stream_password_change", "password_change_alerts"),
    ("stream_profile_table", "read_profile_table"),
    ("stream_read_alerts", "read_alerts"),
    ("stream_reject_malformed", "reject_malformed"),
    ("stream_ingest_events", "ingest_events"),
    ("stream_alert_feed", "alert_feed"),
    ("stream_geo_alerts", "geo_alerts"),
    ("stream_severity_counts", "severity_counts"),
    ("stream_alert_total", "alert_total"),
    ("stream_recent_alerts", "recent_alerts"),
]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/{SCALE}"


@pytest.mark.parametrize("stream_name,batch_name", EXACT)
def test_stream_equals_batch(spark, folder, stream_name, batch_name):
    batch = getattr(jobs, batch_name)(spark, folder)
    got, cols = spark_rows(getattr(streams, stream_name)(spark, folder), batch.columns)
    want, _ = spark_rows(batch, cols)
    assert got == want


def _pdf(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def _by_user(rows):
    out = {}
    for r in rows:
        out.setdefault(r.user_id, Counter())[r.alert_id] += 1
    return out


def test_takeover_exact_for_users_in_order(spark, folder):
    tx, auth = _pdf(spark, folder, "bank_transactions"), _pdf(spark, folder, "auth_events")
    ev = pd.concat([tx.assign(kind=1)[["user_id", "timestamp", "record_time", "kind", "offset"]],
                    auth.assign(kind=0)[["user_id", "timestamp", "record_time", "kind", "offset"]]])
    in_order = set()
    for user, g in ev.groupby("user_id"):
        arrival = g.sort_values(["record_time", "kind", "offset"], kind="mergesort")
        payload = g.sort_values(["timestamp", "kind", "offset"], kind="mergesort")
        if list(arrival.index) == list(payload.index) and list(arrival.kind) == list(payload.kind):
            in_order.add(user)
    got = _by_user(streams.stream_account_takeover(spark, folder).collect())
    want = _by_user(jobs.account_takeover_alerts(spark, folder).collect())
    assert in_order
    for user in in_order:
        assert got.get(user, Counter()) == want.get(user, Counter()), user


def test_travel_exact_for_users_in_order(spark, folder):
    auth = _pdf(spark, folder, "auth_events")
    logins = auth[auth.event_type == "login"]
    in_order = set()
    for user, g in logins.groupby("user_id"):
        arrival = g.sort_values(["record_time", "offset"], kind="mergesort")
        payload = g.sort_values(["timestamp", "offset"], kind="mergesort")
        if list(arrival.timestamp) == list(payload.timestamp):
            in_order.add(user)
    got = _by_user(streams.stream_faraway_login(spark, folder).collect())
    want = _by_user(jobs.faraway_login_alerts(spark, folder).collect())
    assert in_order
    for user in in_order:
        assert got.get(user, Counter()) == want.get(user, Counter()), user


def _late_prone(tx, margin):
    """Row positions for which an earlier arrival carries a payload time more than ``margin`` later."""
    ordered = tx.sort_values(["record_time", "partition", "offset"], kind="mergesort")
    seen = ordered["timestamp"].cummax().shift(1)
    return set(ordered.index[(seen - ordered["timestamp"]) > margin])


@pytest.mark.parametrize("slices", [4, 12])
def test_burst_windows_within_allowed_error(spark, folder, monkeypatch, slices):
    monkeypatch.setattr(streams, "SLICES", slices)
    tx = _pdf(spark, folder, "bank_transactions")
    size = 300000
    tx["window_start"] = tx["timestamp"] - tx["timestamp"] % size
    ordered = tx.sort_values(["record_time", "partition", "offset"], kind="mergesort")
    seen = ordered["timestamp"].cummax().shift(1)
    late = set(ordered.index[seen >= ordered["window_start"] + size])
    got = {(r.user_id, r.window_start): int(r.description.split()[0]) for r in streams.stream_burst(spark, folder).collect()}
    for (user, ws), g in tx.groupby(["user_id", "window_start"]):
        full = len(g)
        on_time = len([i for i in g.index if i not in late])
        if len(g.index.intersection(list(late))) == 0:
            assert got.get((user, ws)) == (full if full >= 5 else None)
        elif (user, ws) in got:
            assert on_time <= got[(user, ws)] <= full and got[(user, ws)] >= 5
        else:
            assert on_time < 5


@pytest.mark.parametrize("slices", [4, 12])
def test_emptying_windows_without_late_rows_are_exact(spark, folder, monkeypatch, slices):
    monkeypatch.setattr(streams, "SLICES", slices)
    tx = _pdf(spark, folder, "bank_transactions")
    late = _late_prone(tx, 720000)
    late_users_times = {(tx.loc[i, "user_id"], tx.loc[i, "timestamp"]) for i in late}
    got = {(r.user_id, r.window_start): r.description for r in streams.stream_emptying_account(spark, folder).collect()}
    want = {(r.user_id, r.window_start): r.description for r in jobs.emptying_account_alerts(spark, folder).collect()}
    for key in set(got) | set(want):
        user, start = key
        touched = any(u == user and start <= t <= start + 600000 for u, t in late_users_times)
        if not touched:
            assert got.get(key) == want.get(key), key


def test_unknown_device_judged_against_a_current_or_later_profile(spark, folder):
    auth = _pdf(spark, folder, "auth_events")
    log = _pdf(spark, folder, "profile_changelog").sort_values(["partition", "offset"], kind="mergesort")
    versions = {}
    for r in log.itertuples(index=False):
        if r.value is None:
            trusted = None
        else:
            listed = json.loads(r.value).get("trustedDevices")
            trusted = set(x for x in (listed or []) if x is not None)
        versions.setdefault(r.key, []).append((r.record_time, trusted))
    got = Counter(r.alert_id for r in streams.stream_unknown_device(spark, folder).collect())
    raw = spark.read.parquet(f"{folder}/auth_events.parquet")
    ids = raw.select("partition", "offset", stable_id(F.lit("UNKNOWN_DEVICE"), "partition", "offset", "event_id").alias("id"))
    keyed = {(r.partition, r.offset): r.id for r in ids.collect()}
    for r in auth.itertuples(index=False):
        if r.device_id is None:
            continue
        history = versions.get(r.user_id, [])
        arrived = [i for i, (t, _) in enumerate(history) if t <= r.record_time]
        start = arrived[-1] if arrived else None
        candidates = [history[i][1] for i in range(start, len(history))] if start is not None else \
            [None] + [v for _, v in history]
        verdicts = {v is not None and r.device_id not in v for v in candidates}
        alerted = got.get(keyed[(r.partition, r.offset)], 0) > 0
        if len(verdicts) == 1:
            assert alerted == verdicts.pop(), (r.user_id, r.event_id)


def test_trailing_stream_and_window_changelog(spark, folder):
    got, cols = spark_rows(streams.stream_emptying_account_trailing(spark, folder))
    want, _ = spark_rows(jobs.emptying_account_alerts_trailing(spark, folder), cols)
    tx = _pdf(spark, folder, "bank_transactions")
    late = _late_prone(tx, 720000)
    late_keys = {(tx.loc[i, "user_id"], tx.loc[i, "timestamp"]) for i in late}
    for row in set(got) ^ set(want):
        user, start = row[4], row[-2]
        assert any(u == user and start <= t <= start + 600000 for u, t in late_keys), row
    updates = streams.stream_window_updates(spark, folder)
    final = {(r.user_id, r.window_start): r.transactions
             for r in updates.groupBy("user_id", "window_start").agg(F.max("transactions").alias("transactions")).collect()}
    counts = {(r.user_id, r.window_start): r.transactions for r in jobs.user_window_counts(spark, folder).collect()}
    assert set(final) <= set(counts) and all(final[k] <= counts[k] for k in final)


def test_burst_changelog_ends_at_the_final_alert(spark, folder):
    updates = streams.stream_burst_updates(spark, folder)
    latest = updates.groupBy("user_id", "window_start").agg(
        F.max_by("running_count", "emitted_in_batch").alias("count"), F.min("running_count").alias("first"))
    final = {(r.user_id, r.window_start): int(r.description.split()[0]) for r in streams.stream_burst(spark, folder).collect()}
    rows = latest.collect()
    assert {(r.user_id, r.window_start): r["count"] for r in rows} == final
    assert all(r["first"] >= 5 for r in rows)


def test_all_rules_fill_one_alert_table_like_single_rules(spark, folder):
    got = Counter(tuple(r) for r in streams.stream_all_alerts(spark, folder).collect())
    single = ("high_amount", "burst", "password_change", "account_takeover", "emptying_account", "faraway_login", "unknown_device")
    want = Counter()
    for rule in single:
        want.update(tuple(r) for r in getattr(streams, f"stream_{rule}")(spark, folder).select(*ALERT_COLUMNS).collect())
    # NaN never equals itself, so rows are compared as text
    assert Counter({str(k): v for k, v in got.items()}) == Counter({str(k): v for k, v in want.items()})


def test_slices_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(streams, "SLICE_ROWS", 10)
    feed = spark.range(95).withColumnRenamed("id", "record_time")
    run = streams.StreamRun(spark, "slices", {"numbers": feed})
    sizes = []
    for _ in run.replay.each_slice():
        sizes.append(spark.read.parquet(run.replay.feed_path("numbers")).count() - sum(sizes))
    assert len(sizes) == 10 and sum(sizes) == 95 and max(sizes) <= 12
