"""Nightly runs against a plain multiset replay, and the threshold sweep against the rules themselves."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from riskflow.plans import detectors, jobs, nightly
from riskflow.schemas import ALERT_COLUMNS, AUTH_SCHEMA, CLIENT_SCHEMA, PROFILE_CHANGELOG_SCHEMA, TRANSACTION_SCHEMA
from riskflow.sources import profiles, tables
from tests.builders import SAO_PAULO, TOKYO


def content(rows):
    """Alerts without their ids, as text because NaN never equals itself."""
    return Counter(str(tuple(r[c] for c in ALERT_COLUMNS[1:])) for r in rows)


def test_nightly_runs_match_a_plain_replay(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.001", str(tmp_path / "alerts")
    got = jobs.nightly_alert_runs(spark, folder, path).collect()
    tx, auth, log = (f(spark, folder).withColumn("day", F.to_date("record_time")).cache()
                     for f in (tables.transactions, tables.auth_events, tables.profile_changelog))
    days = sorted({r.day for r in tx.select("day").union(auth.select("day")).distinct().collect()})
    assert len(days) > 3 and {r.run_date for r in got} <= set(days)
    table, verdicts = Counter(), Counter()
    for day in days:
        until = F.col("day") <= F.lit(day)
        t, a = tx.filter(until).drop("day"), auth.filter(until).drop("day")
        known = profiles.current_profiles(log.filter(until).drop("day"))
        verdicts += content(detectors.detect_unknown_device(auth.filter(F.col("day") == F.lit(day)).drop("day"), known).collect())
        others = detectors.all_alerts(t, a, known, device_events=a.limit(0)).collect()
        new = (content(others) + verdicts) - table
        assert content(r for r in got if r.run_date == day) == new, day
        table += new
    assert jobs.nightly_alert_runs(spark, folder, path).count() == len(got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sweep_counts_what_the_rules_raise(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tx, auth = tables.transactions(spark, folder), tables.auth_events(spark, folder)
    got = {(r.alert_type, r.factor): (r.alerts, r.users) for r in jobs.threshold_sweep(spark, folder).collect()}
    assert len(got) == 15
    for f in (0.5, 1.0, 2.0):
        want = [
            detectors.detect_high_amount(tx, 50000 * f), detectors.detect_burst(tx, min_count=5 * f),
            detectors.detect_account_takeover(tx, auth, 5000 * f), detectors.detect_emptying_account(tx, max_balance=-1000 * f),
            detectors.detect_faraway_login(auth, 900 * f),
        ]
        kinds = ("HIGH_VALUE_TRANSACTION", "TRANSACTION_BURST", "ACCOUNT_TAKEOVER", "EMPTYING_ACCOUNT", "FARAWAY_LOGIN")
        for kind, alerts in zip(kinds, want):
            users = [r.user_id for r in alerts.select("user_id").collect()]
            assert got[(kind, f)] == (len(users), len(set(users) - {None})), (kind, f)


def test_a_run_leaves_users_without_new_records_alone(spark, tmp_path):
    row = lambda i, user, day, amount: (f"t{i}", "acc", user, "PIX", amount, "d", "ip", None, 1000 * i, 0, i, datetime(2024, 5, day, 12))
    # invented payments; the quiet user's would alert if it were looked at again
    tx = spark.createDataFrame([row(1, "quiet", 20, 90000.0), row(2, "busy", 20, 80000.0), row(3, "busy", 21, 70000.0), row(4, None, 21, 60000.0)], TRANSACTION_SCHEMA)
    auth, known = spark.createDataFrame([], AUTH_SCHEMA), spark.createDataFrame([], CLIENT_SCHEMA)
    path = str(tmp_path / "alerts")
    for _ in range(2):
        nightly.nightly_run(tx, auth, known, date(2024, 5, 21), path)
        assert Counter(r.timestamp for r in spark.read.parquet(path).collect()) == {2000: 1, 3000: 1, 4000: 1}
    nightly.nightly_run(tx, auth, known, date(2024, 5, 20), path)
    assert {r.timestamp for r in spark.read.parquet(path).collect()} == {1000, 2000, 3000, 4000}


def test_a_resumed_run_goes_on_from_earlier_logins(spark, tmp_path):
    hour, midnight = 3_600_000, 1716249600000  # of 2024-05-21
    arrived = lambda at: datetime(2024, 5, 21 if at > 0 else 20, 12)
    pay = lambda i, at, amount: (f"t{i}", "acc", "u", "PIX", amount, "d", "ip", None, midnight + at * hour, 0, i, arrived(at))
    event = lambda i, at, kind, where: (f"a{i}", "u", kind, "d", "ip", *where, midnight + at * hour, [], None, 0, i, arrived(at))
    # invented events: the new payment and the new login are only suspicious after those of the evening before
    tx = spark.createDataFrame([pay(1, -5, 90000.0), pay(2, 6, 6000.0)], TRANSACTION_SCHEMA)
    auth = spark.createDataFrame([event(1, -4, "login", SAO_PAULO), event(2, -3, "password_change", SAO_PAULO), event(3, 7, "login", TOKYO)], AUTH_SCHEMA)
    known, path = spark.createDataFrame([], CLIENT_SCHEMA), str(tmp_path / "alerts")
    for _ in range(2):
        nightly.nightly_run(tx, auth, known, date(2024, 5, 21), path, resumed=True)
        assert Counter(r.alert_type for r in spark.read.parquet(path).collect()) == {"ACCOUNT_TAKEOVER": 1, "FARAWAY_LOGIN": 1}


def test_runs_read_the_days_that_they_need_from_records_stored_by_day(spark, tmp_path, monkeypatch):
    hour, midnight = 3_600_000, 1716249600000  # of 2024-05-21
    arrived = lambda day: day and datetime(2024, 5, day, 12)
    pay = lambda i, user, day, at, amount: (f"t{i}", "acc", user, "PIX", amount, "d", "ip", None, at, 0, i, arrived(day))
    event = lambda i, user, day, at, kind, where=SAO_PAULO: (f"a{i}", user, kind, "d", "ip", *where, at, [], None, 0, i, arrived(day))
    # invented records: late ones, repeated ones, and some without a user, a time or a day of arrival
    payments = [
        pay(1, "ana", 20, midnight - 5 * hour, 90000.0), pay(2, "ana", 21, midnight + hour, 6000.0), pay(2, "ana", 21, midnight + hour, 6000.0),
        pay(3, "bia", 20, midnight - 6 * hour, 70000.0), pay(4, "bia", 21, midnight - 8 * hour, 80000.0), pay(5, None, 22, midnight + 30 * hour, 60000.0),
        pay(6, "caio", 20, None, 60000.0), pay(7, "caio", 22, None, 65000.0), pay(8, "caio", None, midnight, 75000.0),
    ]
    events = [
        event(1, "ana", 20, midnight - 4 * hour, "login"), event(2, "ana", 20, midnight - 3 * hour, "password_change"), event(3, "ana", 22, midnight + 25 * hour, "login", TOKYO),
        event(4, "ana", 22, midnight + 24 * hour, "login"), event(5, None, 21, midnight, "password_change"), event(6, "caio", 22, None, "password_change"),
    ]
    tx, auth = spark.createDataFrame(payments, TRANSACTION_SCHEMA), spark.createDataFrame(events, AUTH_SCHEMA)
    changelog = spark.createDataFrame([], PROFILE_CHANGELOG_SCHEMA)
    for name, rows in ((tables.TRANSACTIONS, tx), (tables.AUTH_EVENTS, auth), (tables.PROFILE_CHANGELOG, changelog)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    plain, stored, run = str(tmp_path / "plain"), str(tmp_path / "stored"), nightly.nightly_run
    for day in (20, 21, 22):
        run(tx, auth, spark.createDataFrame([], CLIENT_SCHEMA), date(2024, 5, day), plain, resumed=day > 20)

    def watched(tx, auth, profiles, day, path, resumed):
        for rows in (tx, auth):
            plan = rows.where(F.col("arrival_day") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
            assert "PartitionFilters: [isnotnull(arrival_day" in plan
        run(tx, auth, profiles, day, path, resumed)

    monkeypatch.setattr(nightly, "nightly_run", watched)
    got = jobs.nightly_alert_runs(spark, str(tmp_path), stored)
    text = lambda rows: Counter(str(tuple(r)) for r in rows.select(*ALERT_COLUMNS, "run_date").collect())
    assert text(got) == text(spark.read.parquet(plain)) and got.count() > 8
