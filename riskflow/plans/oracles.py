"""Reference SQL for the batch jobs, as DuckDB runs it over the stored tables.

Each ``sql/NAME.sql`` states what job ``NAME`` returns in plain SQL, usually
by a brute-force formulation (range self-joins instead of running totals,
``lag`` over whole users instead of bucketed scans).  The tables are
registered as views under their own names.  Tests compare every job with its
statement.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ALERT_LIST = 'alert_id, account_id, severity, alert_type, user_id, description, "timestamp", latitude, longitude'

RULE_QUERIES = (
    "high_amount_alerts",
    "burst_alerts",
    "unknown_device_alerts",
    "password_change_alerts",
    "account_takeover_alerts",
    "emptying_account_alerts",
    "faraway_login_alerts",
)


@cache
def statements() -> dict[str, str]:
    """Reference SQL by job name."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    union = "\nUNION ALL\n".join(f"SELECT {ALERT_LIST} FROM (\n{out[name]}\n)" for name in RULE_QUERIES)
    out["all_alerts"] = union
    out["user_alert_summary"] = f"""
SELECT user_id, count(*) AS total,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE severity = 'HIGH') AS high,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE severity = 'LOW') AS low,
       count(DISTINCT alert_type) AS rules,
       min("timestamp") AS first_alert, max("timestamp") AS last_alert
FROM (
{union}
) GROUP BY user_id"""
    out["alert_reconciliation"] = f"""
WITH bank_transactions AS (SELECT DISTINCT ON ("partition", "offset") * FROM main.bank_transactions),
     auth_events AS (SELECT DISTINCT ON ("partition", "offset") * FROM main.auth_events),
     a AS (
  SELECT alert_type, user_id, account_id, 1 AS expected, 0 AS stored FROM (
{union}
  ) UNION ALL SELECT alert_type, user_id, account_id, 0, 1 FROM (SELECT DISTINCT ON (alert_id) * FROM alert_log)
)
SELECT alert_type, user_id, account_id, sum(expected) AS expected, sum(stored) AS stored,
       greatest(sum(expected) - sum(stored), 0) AS missing, greatest(sum(stored) - sum(expected), 0) AS surplus
FROM a GROUP BY ALL"""
    return out
