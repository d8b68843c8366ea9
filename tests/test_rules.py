"""Rule scenarios and boundary cases, each asserting the complete set of alerts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskflow.plans import detectors
from riskflow.operators.windows import window_updates
from tests.builders import SAO_PAULO, T0, TOKYO, Events, profiles


def run_all(spark, ev, users=None, trusted=None):
    tx, auth = ev.frames(spark)
    users = users or sorted({r[2] for r in ev.tx} | {r[1] for r in ev.auth})
    alerts = detectors.all_alerts(tx, auth, profiles(spark, users, trusted))
    rows = alerts.collect()
    return Counter(r.alert_type for r in rows), rows


def test_high_amount_only(spark):
    counts, rows = run_all(spark, Events().pay("u1", 0, 100000.0))
    assert counts == Counter({"HIGH_VALUE_TRANSACTION": 1})
    r = rows[0]
    assert r.description == "Transaction of R$100000.00 exceeds high-value threshold | device=dev-u1-0 | ip=177.10.0.1"
    assert (r.severity, r.account_id, r.timestamp, r.latitude) == ("HIGH", "acc-u1-0", T0, None)


def test_burst_of_six(spark):
    ev = Events()
    for i in range(6):
        ev.pay("u1", i * 200, 50.0)
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"TRANSACTION_BURST": 1})
    assert rows[0].description == "6 transactions in 5-minute window by user u1"
    assert rows[0].account_id == "u1" and rows[0].timestamp == T0 + 1000
    ups = window_updates(ev.frames(spark)[0], 300000).filter(F.col("running_count") >= 5)
    assert sorted(r.running_count for r in ups.collect()) == [5, 6]


def test_unknown_device_login(spark):
    ev = Events().auth_event("u1", 0, device="dev-x").pay("u1", 1500, 250.0)
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"UNKNOWN_DEVICE": 1})
    assert rows[0].description == "Login from unknown device: dev-x"
    assert (rows[0].latitude, rows[0].longitude) == SAO_PAULO


def test_change_then_login_does_not_take_over(spark):
    ev = Events().auth_event("u1", 0, "password_change").auth_event("u1", 2500).pay("u1", 4000, 5500.0)
    assert run_all(spark, ev)[0] == Counter({"PASSWORD_CHANGE": 1})


def test_takeover_from_unknown_device(spark):
    ev = (Events().auth_event("u1", 0, device="dev-x").auth_event("u1", 2000, "password_change", device="dev-x")
          .pay("u1", 4000, 5500.0))
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"UNKNOWN_DEVICE": 2, "PASSWORD_CHANGE": 1, "ACCOUNT_TAKEOVER": 1})
    take = [r for r in rows if r.alert_type == "ACCOUNT_TAKEOVER"][0]
    assert take.description == "Account takeover: account=acc-u1-0 | device=dev-u1-0 | R$5500.00"
    assert take.severity == "CRITICAL" and take.latitude is None


def test_emptying_windows_of_six(spark):
    ev = Events()
    for i in range(6):
        ev.pay("u1", i * 200, 8750.0)
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"TRANSACTION_BURST": 1, "EMPTYING_ACCOUNT": 7})
    found = sorted(int(r.description.split(" in ")[1].split()[0]) for r in rows if r.alert_type == "EMPTYING_ACCOUNT")
    assert found == [3, 3, 4, 4, 5, 5, 6]


def test_impossible_travel_true_and_legacy(spark):
    ev = Events().auth_event("u1", 0).auth_event("u1", 500, where=TOKYO)
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"FARAWAY_LOGIN": 1})
    assert rows[0].description == "Impossible travel: 18529 km at 133408793 km/h"
    _, auth = ev.frames(spark)
    legacy = detectors.detect_faraway_login(auth, legacy_speed=True).collect()
    assert legacy[0].description == "Impossible travel: 18529 km at 133409 km/h"
    assert (rows[0].latitude, rows[0].longitude) == TOKYO


def test_legitimate_traffic_is_quiet(spark):
    assert run_all(spark, Events().auth_event("u1", 0).pay("u1", 300, 175.0))[0] == Counter()


def test_browser_takeover_scenario(spark):
    ev = (Events().auth_event("u1", 0, device="dev-x").auth_event("u1", 300, "password_change")
          .pay("u1", 600, 60000.0))
    counts, _ = run_all(spark, ev)
    assert counts == Counter({"UNKNOWN_DEVICE": 1, "PASSWORD_CHANGE": 1, "ACCOUNT_TAKEOVER": 1,
                              "HIGH_VALUE_TRANSACTION": 1})


def test_sum_of_exactly_one_thousand_does_not_empty(spark):
    ev = Events()
    for i in range(5):
        ev.pay("u1", i * 200, 200.0)
    assert run_all(spark, ev)[0] == Counter({"TRANSACTION_BURST": 1})


def test_four_withdrawals_give_three_windows(spark):
    ev = Events()
    for i in range(4):
        ev.pay("u1", i * 200, 4000.0)
    assert run_all(spark, ev)[0] == Counter({"EMPTYING_ACCOUNT": 3})


def test_transaction_before_login_and_change(spark):
    ev = (Events().pay("u1", 0, 5500.0).auth_event("u1", 5000, device="dev-x")
          .auth_event("u1", 10000, "password_change"))
    assert run_all(spark, ev)[0] == Counter({"UNKNOWN_DEVICE": 1, "PASSWORD_CHANGE": 1})


@pytest.mark.parametrize("amounts,expected", [
    ([(0, 50000.0), (1, 50000.01)], 1),
])
def test_threshold_is_strict(spark, amounts, expected):
    ev = Events()
    for at, amount in amounts:
        ev.pay("u1", at, amount)
    assert run_all(spark, ev)[0]["HIGH_VALUE_TRANSACTION"] == expected


def test_window_boundary_splits_a_burst(spark):
    ev = Events()
    for at in range(299996, 300001):
        ev.pay("u1", at, 10.0)
    assert run_all(spark, ev)[0] == Counter()


@pytest.mark.parametrize("times,expected", [((0, 1, 600000), 1), ((0, 1, 600001), 0)])
def test_sliding_window_ends_are_inclusive(spark, times, expected):
    ev = Events()
    for at in times:
        ev.pay("u1", at, 400.0)
    assert run_all(spark, ev)[0]["EMPTYING_ACCOUNT"] == expected


def test_exact_cents_sum(spark):
    ev = Events().pay("u1", 0, 333.33).pay("u1", 1, 333.33).pay("u1", 2, 333.34)
    assert run_all(spark, ev)[0] == Counter()


def test_equal_times_are_one_window(spark):
    ev = Events()
    for _ in range(3):
        ev.pay("u1", 0, 400.0)
    assert run_all(spark, ev)[0] == Counter({"EMPTYING_ACCOUNT": 1})


def test_following_window_after_a_deposit(spark):
    ev = Events().pay("u1", 0, -5000.0)
    for at in (1000, 2000, 3000):
        ev.pay("u1", at, 400.0)
    tx, _ = ev.frames(spark)
    every = detectors.detect_emptying_account(tx).collect()
    assert [r.window_start for r in every] == [T0 + 1]
    assert detectors.detect_emptying_account(tx, windows="trailing").count() == 0


def test_takeover_boundaries(spark):
    ev = (Events().auth_event("u1", 0).auth_event("u1", 1, "password_change").pay("u1", 2, 5000.0)
          .pay("u1", 3, 4999.99))
    assert run_all(spark, ev)[0] == Counter({"PASSWORD_CHANGE": 1, "ACCOUNT_TAKEOVER": 1})
    ev = (Events().auth_event("u1", 0).auth_event("u1", 1, "password_change").auth_event("u1", 2)
          .pay("u1", 3, 5000.0))
    assert run_all(spark, ev)[0] == Counter({"PASSWORD_CHANGE": 1})
    day = 24 * 3600 * 1000
    ev = (Events().auth_event("u1", 0).auth_event("u1", 1, "password_change").pay("u1", 30 * day, 5000.0)
          .pay("u1", 60 * day, 5000.0))
    assert run_all(spark, ev)[0] == Counter({"PASSWORD_CHANGE": 1, "ACCOUNT_TAKEOVER": 2})
    ev = (Events().auth_event("u1", 0).auth_event("u1", 1, "password_change")
          .auth_event("u1", 2, "password_change").pay("u1", 2, 5000.0))
    assert run_all(spark, ev)[0] == Counter({"PASSWORD_CHANGE": 2})


def test_travel_boundaries(spark):
    assert run_all(spark, Events().auth_event("u1", 0).auth_event("u1", 0, where=TOKYO))[0] == Counter()
    ev = Events().auth_event("u1", 0).auth_event("u1", 3600000, where=TOKYO)
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"FARAWAY_LOGIN": 1}) and rows[0].description.startswith("Impossible travel: 18529 km")
    _, auth = ev.frames(spark)
    assert detectors.detect_faraway_login(auth, legacy_speed=True).count() == 0
    ev = Events().auth_event("u1", 0).auth_event("u1", 74000, where=TOKYO).auth_event("u1", 149000)
    _, auth = ev.frames(spark)
    assert detectors.detect_faraway_login(auth).count() == 2
    legacy = detectors.detect_faraway_login(auth, legacy_speed=True).collect()
    assert len(legacy) == 1 and legacy[0].description.endswith("at 901 km/h")
    ev = Events().auth_event("u1", 0).auth_event("u1", 1000, where=(0.0, 0.0))
    _, auth = ev.frames(spark)
    assert [r.description.split(" km")[0] for r in detectors.detect_faraway_login(auth).collect()] == \
        ["Impossible travel: 5665"]


def test_null_device_and_missing_profile(spark):
    ev = Events().auth_event("u1", 0, device=None).auth_event("u2", 0, device="dev-x")
    assert run_all(spark, ev, users=["u1"])[0] == Counter()


@pytest.mark.parametrize("trusted", [[], None, [None]])
def test_empty_or_null_trusted_list_flags_every_device(spark, trusted):
    ev = Events().auth_event("u1", 0)
    tx, auth = ev.frames(spark)
    prof = profiles(spark, ["u1"], {"u1": trusted}).selectExpr(
        "user_id", "accounts", "coalesce(trusted_devices, array()) AS trusted_devices", "home_ip")
    assert detectors.detect_unknown_device(auth, prof).count() == 1


def test_two_accounts_pool_into_one_burst(spark):
    ev = Events()
    for i in range(5):
        ev.pay("u1", i * 10, 10.0, account=f"acc-u1-{i % 2}")
    counts, rows = run_all(spark, ev)
    assert counts == Counter({"TRANSACTION_BURST": 1}) and rows[0].account_id == "u1"


def test_alert_ids_repeat_and_differ(spark):
    ev = Events().pay("u1", 0, 60000.0).pay("u1", 1, 60000.0)
    tx, _ = ev.frames(spark)
    first = sorted(r.alert_id for r in detectors.detect_high_amount(tx).collect())
    again = sorted(r.alert_id for r in detectors.detect_high_amount(tx).collect())
    assert first == again and len(set(first)) == 2
