"""Every batch job equals its reference SQL (DuckDB) on the stored tables, as a multiset."""

import pytest

from riskflow.plans import jobs
from riskflow.plans.oracles import statements
from tests.compare import diff, duck

NAMES = sorted(statements())


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, connections, name, scale):
    folder = f"{data_root}/{scale}"
    con = connections.setdefault(scale, duck(folder))
    only_spark, only_sql = diff(getattr(jobs, name)(spark, folder), con, statements()[name])
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


@pytest.mark.parametrize("name", ["all_alerts", "sliding_outflow_windows", "asof_auth_state", "profile_versions",
                                  "late_burst_records", "window_updates"])
def test_larger_scale_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    only_spark, only_sql = diff(getattr(jobs, name)(spark, folder), duck(folder), statements()[name])
    assert not only_spark and not only_sql
