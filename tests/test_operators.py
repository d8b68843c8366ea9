"""Operators against brute-force Python models on small random inputs (including a hot key)."""

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskflow.operators.scan import busy_keys, prefix_scan
from riskflow.operators.sequences import asof_auth_state, consecutive_logins
from riskflow.operators.windows import sliding_windows, window_tasks
from riskflow.schemas import AUTH_SCHEMA, TRANSACTION_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# every key split, only the hot one, none
busy_st = st.sampled_from([0, 8, 10**6])
rows_st = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]), st.integers(0, 40), st.integers(-300, 900)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows_st, busy_st)
def test_prefix_scan_matches_running_totals(spark, rows, busy_rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, o long, v long")
    out = prefix_scan(df, ["k"], F.floor(F.col("t") / 7), ["t", "o"],
                      [("s", "sum", F.col("v")), ("m", "max", F.col("v")), ("l", "last", F.col("o"))],
                      busy_rows=busy_rows, busy=busy_keys([df, df.limit(0)], ["k"], busy_rows) if len(rows) % 2 else None)
    got = {r.o: (r.s, r.m, r.l) for r in out.collect()}
    for k, t, o, v in data:
        before = [d for d in data if d[0] == k and (d[1], d[2]) <= (t, o)]
        assert got[o] == (sum(d[3] for d in before), max(d[3] for d in before), max(before, key=lambda d: (d[1], d[2]))[2])


@SETTINGS
@given(rows_st, busy_st)
def test_prefix_scan_before_value_excludes_ties(spark, rows, busy_rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t long, o long, v long")
    out = prefix_scan(df, ["k"], F.floor(F.col("t") / 5), ["t"], [("m", "max", F.col("v"))], frame="before_value",
                      busy_rows=busy_rows)
    got = {r.o: r.m for r in out.collect()}
    for k, t, o, v in data:
        earlier = [d[3] for d in data if d[0] == k and d[1] < t]
        assert got[o] == (max(earlier) if earlier else None)


tx_st = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "u"]), st.integers(0, 3000), st.one_of(st.none(), st.integers(-50000, 90000))),
    min_size=1, max_size=30,
)


@SETTINGS
@given(tx_st)
def test_sliding_windows_match_brute_force(spark, rows):
    size = 1000
    data = [(f"t{i}", f"acc{i % 3}", u, "PIX", None if c is None else c / 100, "d", "ip", None, ts, 0, i, None)
            for i, (u, ts, c) in enumerate(rows)]
    got = {(r.user_id, r.window_start): (r.transactions, r.balance, r.last_account_id)
           for r in sliding_windows(spark.createDataFrame(data, TRANSACTION_SCHEMA), size, bucket_ms=700).collect()}
    by_user = defaultdict(list)
    for r in data:
        by_user[r[2]].append(r)
    want = {}
    for u, rs in by_user.items():
        starts = {r[8] - size for r in rs} | {r[8] + 1 for r in rs}
        for a in starts:
            inside = [r for r in rs if a <= r[8] <= a + size]
            if inside:
                total = sum(Decimal(0) if r[4] is None else Decimal(str(r[4])).quantize(Decimal("0.01")) for r in inside)
                last = max(inside, key=lambda r: (r[8], r[10]))
                want[(u, a)] = (len(inside), -total, last[1])
    assert got == want


auth_st = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "v"]), st.integers(0, 200), st.sampled_from(["login", "password_change", "LOGIN", None])),
    min_size=1, max_size=30,
)


@SETTINGS
@given(auth_st, tx_st, busy_st)
def test_asof_state_matches_brute_force(spark, auths, txs, busy_rows):
    auth = [(f"e{i}", u, et, "d", "ip", 0.0, 0.0, ts, [], None, 0, i, None) for i, (u, ts, et) in enumerate(auths)]
    tx = [(f"t{i}", "acc", "hot" if u == "u" else "v", "PIX", 1.0, "d", "ip", None, ts % 220, 0, i, None)
          for i, (u, ts, _) in enumerate(txs)]
    out = asof_auth_state(spark.createDataFrame(tx, TRANSACTION_SCHEMA), spark.createDataFrame(auth, AUTH_SCHEMA),
                          bucket_ms=37, busy_rows=busy_rows).collect()
    got = sorted((r.offset, r.last_login, r.last_password_change, r.auth_seen) for r in out)
    want = []
    for t in tx:
        seen = [a for a in auth if a[1] == t[2] and a[7] <= t[8]]
        lg = [a[7] for a in seen if a[2] == "login"]
        pw = [a[7] for a in seen if a[2] == "password_change"]
        want.append((t[10], max(lg) if lg else None, max(pw) if pw else None, len(seen)))
    assert got == sorted(want)


@SETTINGS
@given(auth_st, busy_st)
def test_consecutive_logins_match_brute_force(spark, auths, busy_rows):
    auth = [(f"e{i}", u, "login", "d", "ip", float(i), 0.0, ts, [], None, 0, i, None) for i, (u, ts, _) in enumerate(auths)]
    out = consecutive_logins(spark.createDataFrame(auth, AUTH_SCHEMA), bucket_ms=23, busy_rows=busy_rows).collect()
    got = {r.event_id: r.previous_event_id for r in out}
    want = {}
    for u in {a[1] for a in auth}:
        seq = sorted((a for a in auth if a[1] == u), key=lambda a: (a[7], a[11]))
        for p, c in zip([None] + seq[:-1], seq):
            want[c[0]] = None if p is None else p[0]
    assert got == want


def test_window_tasks_follow_the_rows(spark):
    assert [window_tasks(spark.range(rows), 10) for rows in (10, 1000, 10_000)] == [None, 100, 1000]
    tx = spark.range(250_000).selectExpr("concat('u', id % 50000) AS user_id", "id AS timestamp", "id AS offset", "'a' AS account_id", "1.0D AS amount")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert sliding_windows(tx, 10).rdd.getNumPartitions() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
