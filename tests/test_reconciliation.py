"""Stored alerts against those that the rules raise (all rows are made up for the test)."""

from riskflow.plans import detectors, jobs
from riskflow.schemas import ALERT_SCHEMA, PROFILE_CHANGELOG_SCHEMA
from riskflow.sources import tables
from tests.builders import T0, Events, profiles


def test_copies_are_left_out_once_for_all_rules(spark, tmp_path):
    events = Events().pay("ana", 0, 60000.0).pay("ana", 0, 60000.0, offset=1).pay("bia", 0, 70000.0).auth_event("ana", 0, "password_change")
    tx, auth = events.frames(spark)
    alert = ("id-1", "acc-ana-0", "HIGH", "HIGH_VALUE_TRANSACTION", "ana", "made up", T0, None, None)
    changelog, log = spark.createDataFrame([], PROFILE_CHANGELOG_SCHEMA), spark.createDataFrame([alert, alert], ALERT_SCHEMA)
    for name, rows in ((tables.TRANSACTIONS, tx), (tables.AUTH_EVENTS, auth), (tables.PROFILE_CHANGELOG, changelog), (tables.ALERT_LOG, log)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    found = jobs.alert_reconciliation(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        ("HIGH_VALUE_TRANSACTION", "ana", "acc-ana-0", 1, 1, 0, 0), ("HIGH_VALUE_TRANSACTION", "bia", "acc-bia-0", 1, 0, 1, 0),
        ("PASSWORD_CHANGE", "ana", "ana", 1, 0, 1, 0),
    }
    # only the stored alerts are still to be told from their copies: the rules read saved records
    assert found._jdf.queryExecution().analyzed().toString().count("Deduplicate") == 1
    # and the rules on single amounts look only at the large payments
    assert any("/large_payments/" in file for file in found.inputFiles())


def test_stored_large_payments_give_the_same_alerts(spark):
    events = Events()
    for n, amount in enumerate([None, float("nan"), -90000.0, 0.0, 4999.99, 5000.0, 50000.0, 50000.01, float("inf")]):
        events.pay("ana", 3000 + n, amount).pay("ana", 3000 + n, amount).pay(None, n, amount)
    events.auth_event("ana", 1000).auth_event("ana", 2000, "password_change").auth_event(None, 0, "password_change")
    (tx, auth), known = events.frames(spark), profiles(spark, ["ana"])
    want, got = (sorted(map(str, detectors.all_alerts(tx, auth, known, large=large).collect())) for large in (None, detectors.large_payments(tx)))
    assert got == want and sum("ACCOUNT_TAKEOVER" in row for row in got) == 8 and sum("HIGH_VALUE" in row for row in got) == 6
