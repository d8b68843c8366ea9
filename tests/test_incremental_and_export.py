"""Incremental runs against brute force, JSON exports as exact round trips, and the state reader."""

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskflow.functions.alerts import stable_id
from riskflow.plans import jobs
from riskflow.sources import tables
from riskflow.streaming import jobs as streams

CUT = jobs.INCREMENTAL_CUTOFF_MS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _frames(spark, folder):
    tx = spark.read.parquet(f"{folder}/bank_transactions.parquet").toPandas()
    auth = spark.read.parquet(f"{folder}/auth_events.parquet").toPandas()
    for df in (tx, auth):
        df["arrived_ms"] = df["record_time"].map(lambda t: int(pd.Timestamp(t).timestamp() * 1000))
    return tx, auth


def _takeover_keys(tx, auth, seed=None):
    """(partition, offset) of transactions the takeover rule alerts on, given optional saved state."""
    out = Counter()
    seed = seed or {}
    for r in tx[(tx.amount >= 5000) & tx.amount.notna()].itertuples():
        seen = auth[(auth.user_id == r.user_id) & (auth.timestamp <= r.timestamp)]
        logins = list(seen[seen.event_type == "login"].timestamp)
        changes = list(seen[seen.event_type == "password_change"].timestamp)
        l1, p1 = seed.get(r.user_id, (None, None))
        logins += [l1] if l1 is not None else []
        changes += [p1] if p1 is not None else []
        if logins and changes and max(logins) < max(changes) < r.timestamp:
            out[(r.partition, r.offset)] += 1
    return out


def _ids(spark, rows):
    """Alert ids for (alert type, *parts) tuples, computed with the product's id function."""
    if not rows:
        return Counter()
    names = [f"p{i}" for i in range(len(rows[0]))]
    df = spark.createDataFrame([tuple(str(x) for x in r) for r in rows], ", ".join(f"{n} string" for n in names))
    return Counter(r.id for r in df.select(stable_id(*[F.col(n) for n in names]).alias("id")).collect())


def test_incremental_takeover_matches_brute_force(spark, folder):
    tx, auth = _frames(spark, folder)
    tx1, auth1 = tx[tx.arrived_ms < CUT], auth[auth.arrived_ms < CUT]
    tx2, auth2 = tx[tx.arrived_ms >= CUT], auth[auth.arrived_ms >= CUT]
    seed = {}
    for user, g in auth1.groupby("user_id"):
        lg = g[g.event_type == "login"].timestamp
        pw = g[g.event_type == "password_change"].timestamp
        seed[user] = (lg.max() if len(lg) else None, pw.max() if len(pw) else None)
    want = _takeover_keys(tx1, auth1) + _takeover_keys(tx2, auth2, seed)
    ids = {(r.partition, r.offset): r.transaction_id for r in tx.itertuples()}
    rows = [("ACCOUNT_TAKEOVER", p, o, ids[(p, o)]) for (p, o), n in want.items() for _ in range(n)]
    got = Counter(r.alert_id for r in jobs.incremental_account_takeover(spark, folder).collect())
    assert got == _ids(spark, rows)


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h)) * 6371.0


def _travel_alerts(logins, previous=None):
    out = Counter()
    for user, g in logins.groupby("user_id"):
        seq = list(g.sort_values(["timestamp", "offset"], kind="mergesort").itertuples())
        prev = (previous or {}).get(user)
        for cur in seq:
            if prev is not None:
                elapsed = cur.timestamp - prev[0]
                coords = (prev[1], prev[2], cur.latitude, cur.longitude)
                if elapsed > 0 and not any(c is None or (isinstance(c, float) and math.isnan(c)) for c in coords):
                    km = _haversine(coords[:2], coords[2:])
                    if km / (elapsed / 3_600_000) > 900:
                        out[("FARAWAY_LOGIN", cur.partition, cur.offset, cur.event_id, prev[3])] += 1
            prev = (cur.timestamp, cur.latitude, cur.longitude, cur.event_id)
    return out


def test_incremental_travel_matches_brute_force(spark, folder):
    _, auth = _frames(spark, folder)
    logins = auth[auth.event_type == "login"]
    run1, run2 = logins[logins.arrived_ms < CUT], logins[logins.arrived_ms >= CUT]
    saved = {}
    for user, g in run1.groupby("user_id"):
        last = g.sort_values(["timestamp", "offset"], kind="mergesort").iloc[-1]
        saved[user] = (last.timestamp, last.latitude, last.longitude, last.event_id)
    want = _travel_alerts(run1) + _travel_alerts(run2, saved)
    rows = [k for k, n in want.items() for _ in range(n)]
    got = Counter(r.alert_id for r in jobs.incremental_faraway_login(spark, folder).collect())
    assert rows and got == _ids(spark, rows)


def test_alert_and_profile_exports_round_trip(spark, folder):
    encoded = jobs.write_alerts(spark, folder).collect()
    stored = tables.alert_log(spark, folder).collect()

    def stored_lat(v):
        return "NaN" if v is not None and math.isnan(v) else v

    got = Counter(tuple(json.loads(r.value)[k] for k in ("alertId", "userId", "latitude", "timestamp")) for r in encoded)
    want = Counter((r.alert_id, r.user_id, stored_lat(r.latitude), r.timestamp) for r in stored)
    assert got == want
    profiles_out = jobs.publish_profiles(spark, folder).collect()
    assert all(set(json.loads(r.value)) == {"userId", "accounts", "trustedDevices", "homeIp", "homeLatitude",
                                             "homeLongitude"} for r in profiles_out)
    assert all(r.key == json.loads(r.value)["userId"] for r in profiles_out)


def test_state_reader_matches_batch_auth_state(spark, folder):
    state = {r.user_id: (r.last_login, r.last_password_change) for r in streams.read_takeover_state(spark, folder).collect()}
    batch = {r.user_id: (r.last_login, r.last_password_change)
             for r in jobs.auth_state_per_user(spark, folder).collect() if r.login_seen or r.password_change_seen}
    assert state == batch


def test_runs_append_to_a_named_alert_table(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.001", str(tmp_path / "alerts")
    first = jobs.high_amount_alerts(spark, folder, path).count()
    both = jobs.password_change_alerts(spark, folder, path)
    assert first > 0
    assert both.filter("alert_type = 'HIGH_VALUE_TRANSACTION'").count() == first
    assert both.filter("alert_type = 'PASSWORD_CHANGE'").count() == jobs.password_change_alerts(spark, folder).count() > 0
