"""Physical plans of the batch rules: pushed filters, pruned scans, no Python, no Cartesian products."""

import contextlib
import io
import re

import pytest

from riskflow.plans import detectors
from riskflow.sources import profiles, tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def rules(spark, folder):
    tx, auth = tables.transactions(spark, folder), tables.auth_events(spark, folder)
    prof = profiles.current_profiles(tables.profile_changelog(spark, folder))
    return {
        "high_amount": detectors.detect_high_amount(tx),
        "burst": detectors.detect_burst(tx),
        "unknown_device": detectors.detect_unknown_device(auth, prof),
        "password_change": detectors.detect_password_change(auth),
        "account_takeover": detectors.detect_account_takeover(tx, auth),
        "emptying_account": detectors.detect_emptying_account(tx),
        "faraway_login": detectors.detect_faraway_login(auth),
        "all": detectors.all_alerts(tx, auth, prof),
    }


@pytest.fixture(scope="module")
def plans(spark, data_root):
    return {name: plan_of(df) for name, df in rules(spark, f"{data_root}/sf0.001").items()}


@pytest.mark.parametrize("name", ["high_amount", "burst", "unknown_device", "password_change", "account_takeover",
                                  "emptying_account", "faraway_login", "all"])
def test_batch_rules_stay_in_the_jvm(plans, name):
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plans[name]


def test_filters_reach_the_scan(plans):
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,50000.0)]" in plans["high_amount"]


def test_scans_read_only_needed_columns(plans):
    assert "ReadSchema: struct<user_id:string,timestamp:bigint>" in plans["burst"]


def test_ordered_scans_never_partition_by_user_alone(plans):
    exchanges = [line for line in plans["emptying_account"].splitlines() if "hashpartitioning(" in line]
    assert exchanges and all("bucket" in line for line in exchanges), exchanges


def test_sliding_windows_shuffle_once(plans):
    assert len(re.findall(r"^\(\d+\) Exchange", plans["emptying_account"], re.M)) == 1


@pytest.mark.parametrize("name", ["account_takeover", "faraway_login", "emptying_account"])
def test_big_windows_are_bucketed(plans, name):
    """Windows over rows partition by (user, bucket); a window by user alone runs over one row per bucket."""
    specs = [line for line in plans[name].splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert specs
    for spec in specs:
        partition, order = re.findall(r"\[([^\[\]]*)\]", spec)[-2:]
        if "bucket" in partition:
            continue
        assert order.startswith("_scan_bucket") and "," not in order, spec
