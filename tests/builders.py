"""Small hand-made inputs for scenario tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.schemas import AUTH_SCHEMA, TRANSACTION_SCHEMA

T0 = 1715712000000  # a 5-minute boundary
SAO_PAULO = (-23.5, -46.6)
TOKYO = (35.7, 139.7)

PROFILE_DDL = ("user_id string, accounts array<string>, trusted_devices array<string>, home_ip string, "
               "home_latitude double, home_longitude double")


class Events:
    """Collects made-up transactions and auth events with increasing offsets."""

    def __init__(self):
        self.tx, self.auth, self.offset = [], [], 0

    def _next(self):
        self.offset += 1
        return self.offset

    def pay(self, user, at, amount, device="trusted", account=None, offset=None):
        off = offset if offset is not None else self._next()
        dev = f"dev-{user}-0" if device == "trusted" else device
        self.tx.append((f"tx-{off}", account or f"acc-{user}-0", user, "PIX", amount, dev, "177.10.0.1", None,
                        T0 + at, 0, off, None))
        return self

    def auth_event(self, user, at, kind="login", device="trusted", where=SAO_PAULO, offset=None):
        off = offset if offset is not None else self._next()
        dev = f"dev-{user}-0" if device == "trusted" else device
        lat, lon = where if where is not None else (None, None)
        self.auth.append((f"auth-{off}", user, kind, dev, "177.10.0.1", lat, lon, T0 + at, [], None, 0, off, None))
        return self

    def frames(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (spark.createDataFrame(self.tx, TRANSACTION_SCHEMA), spark.createDataFrame(self.auth, AUTH_SCHEMA))


def profiles(spark: SparkSession, users, trusted=None) -> DataFrame:
    rows = []
    for u in users:
        devices = trusted.get(u, [f"dev-{u}-0"]) if trusted else [f"dev-{u}-0"]
        rows.append((u, [f"acc-{u}-0"], devices, "177.10.0.1", -23.5, -46.6))
    return spark.createDataFrame(rows, PROFILE_DDL)
