"""How many alerts and users the rules would flag with lower and higher limits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow import settings as S
from riskflow.functions.predicates import filter_amount, filter_before
from riskflow.operators.sequences import asof_auth_state, consecutive_logins
from riskflow.operators.travel import travel_legs
from riskflow.operators.windows import sliding_windows, tumbling_count
from riskflow.plans.detectors import takeover_inputs


def threshold_sweep(tx: DataFrame, auth: DataFrame, factors: tuple[float, ...] = (0.5, 1.0, 2.0)) -> DataFrame:
    """One row per rule and factor: the limit multiplied by the factor, and the alerts and users above it.

    Each rule runs once, with its loosest limit; its matches are then held
    against all limits.
    """
    low = min(factors)
    large, relevant = takeover_inputs(tx, auth, low * S.TAKEOVER_MIN_AMOUNT)
    takeovers = filter_before(asof_auth_state(large, relevant), "last_login", "last_password_change", "timestamp")
    draining = sliding_windows(tx, S.EMPTYING_WINDOW_MS).filter(F.col("transactions") >= S.EMPTYING_MIN_COUNT)
    legs = travel_legs(consecutive_logins(auth)).filter(~F.isnan("speed_kmh"))

    amount, count, balance, speed = (F.col(c) for c in ("amount", "transactions", "balance", "speed_kmh"))
    matches = {
        S.HIGH_VALUE_TRANSACTION: (S.HIGH_AMOUNT_LIMIT, filter_amount(tx, low * S.HIGH_AMOUNT_LIMIT), lambda limit: amount > limit),
        S.TRANSACTION_BURST: (S.BURST_MIN_COUNT, tumbling_count(tx, S.BURST_WINDOW_MS), lambda limit: count >= limit),
        S.ACCOUNT_TAKEOVER: (S.TAKEOVER_MIN_AMOUNT, takeovers, lambda limit: amount >= limit),
        S.EMPTYING_ACCOUNT: (S.EMPTYING_MAX_BALANCE, draining, lambda limit: balance < limit),
        S.FARAWAY_LOGIN: (S.FARAWAY_MAX_KMH, legs, lambda limit: speed > limit),
    }

    def flagged(alert_type: str, limit: float, rows: DataFrame, passes) -> DataFrame:
        """(alert_type, factor, user_id) for every alert; the factors that a row passes are listed in place."""
        reached: list[Column] = [F.when(passes(F.lit(limit * f)), F.lit(f)) for f in factors]
        return rows.select(F.lit(alert_type).alias("alert_type"), F.explode(F.array_compact(F.array(*reached))).alias("factor"), "user_id")

    found = None
    for alert_type, rule in matches.items():
        part = flagged(alert_type, *rule)
        found = part if found is None else found.unionByName(part)
    # counted per user first, so that no task sees all alerts of a rule
    users = found.groupBy("alert_type", "factor", "user_id").agg(F.count(F.lit(1)).alias("n"))
    totals = users.groupBy("alert_type", "factor").agg(F.sum("n").alias("alerts"), F.count("user_id").alias("users"))
    grid = [(alert_type, float(f), float(limit * f)) for alert_type, (limit, _, _) in matches.items() for f in factors]
    rows = tx.sparkSession.createDataFrame(grid, "alert_type string, factor double, threshold double")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("alerts", "users")]
    return rows.join(totals, ["alert_type", "factor"], "left").select("alert_type", "factor", "threshold", *filled)
