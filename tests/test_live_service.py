"""The service from undecoded topics to the alert topic, stopped, crashed and started again."""

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from riskflow.schemas import ALERT_COLUMNS
from riskflow.streaming import jobs as streams
from riskflow.streaming.jobs import StreamRun
from tests.compare import diff, duck

NOW = {"availableNow": True}


def content(rows):
    return Counter(str(tuple(r[c] for c in ALERT_COLUMNS)) for r in rows)


def missing_as_zero(rows):
    for name in {"amount", "latitude", "longitude", "timestamp"} & set(rows.columns):
        rows = rows.withColumn(name, F.coalesce(name, F.lit(0).cast(rows.schema[name].dataType)))
    return rows


@pytest.mark.parametrize("scale,slices", [("sf0.001", 1), ("sf0.001", 7), ("odd", 4)])
def test_late_records_leave_the_same_trace_in_any_micro_batches(spark, data_root, monkeypatch, scale, slices):
    monkeypatch.setattr(streams, "SLICES", slices)
    only_spark, only_sql = diff(streams.stream_late_records(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), streams.LATE_RECORDS_SQL)
    assert not only_spark and not only_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_state_changes_from_day_to_day(spark, data_root, scale):
    only_spark, only_sql = diff(streams.takeover_state_changes(spark, f"{data_root}/{scale}"), duck(f"{data_root}/{scale}"), streams.STATE_CHANGES_SQL)
    assert not only_spark and not only_sql
