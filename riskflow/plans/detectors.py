"""The seven fraud rules as DataFrame -> alert DataFrame functions.

Each rule takes decoded transactions (``tx``), auth events (``auth``) and,
for the device rule, current profiles.  Thresholds are parameters with the
product defaults from ``riskflow.settings``.  Alert ids hash the rule and the
triggering record's topic position (or the user and window), so runs are
repeatable and distinct alerts get distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow import settings as S
from riskflow.functions.alerts import alert_columns, build_alerts, money, window_label
from riskflow.functions.predicates import filter_amount, filter_before, filter_event_type, filter_windows
from riskflow.operators.joins import untrusted_devices
from riskflow.operators.scan import busy_keys
from riskflow.operators.sequences import asof_auth_state, consecutive_logins
from riskflow.operators.travel import travel_legs
from riskflow.operators.windows import sliding_windows, tumbling_count

# All that the rules read of transactions and of auth events.
TX_COLUMNS = ("transaction_id", "account_id", "user_id", "amount", "device_id", "ip_address", "timestamp", "partition", "offset")
AUTH_COLUMNS = ("event_id", "user_id", "event_type", "device_id", "latitude", "longitude", "timestamp", "partition", "offset")


def detect_high_amount(tx: DataFrame, limit: float = S.HIGH_AMOUNT_LIMIT) -> DataFrame:
    """One HIGH alert per transaction with ``amount > limit``."""
    hits = filter_amount(tx, limit, inclusive=False)
    desc = F.format_string(
        "Transaction of R$%s exceeds high-value threshold | device=%s | ip=%s",
        money(F.col("amount")), F.col("device_id"), F.col("ip_address"),
    )
    return build_alerts(
        hits, alert_type=S.HIGH_VALUE_TRANSACTION, severity="HIGH", account=F.col("account_id"),
        description=desc, id_parts=["partition", "offset", "transaction_id"], timestamp=F.col("timestamp"),
    )


def burst_windows(tx: DataFrame, size_ms: int = S.BURST_WINDOW_MS, min_count: int = S.BURST_MIN_COUNT) -> DataFrame:
    """(user, tumbling window) pairs with at least ``min_count`` transactions."""
    return filter_windows(tumbling_count(tx, size_ms), min_count)


def detect_burst(tx: DataFrame, size_ms: int = S.BURST_WINDOW_MS, min_count: int = S.BURST_MIN_COUNT,
                 keep_window: bool = False) -> DataFrame:
    """One MEDIUM alert per user and epoch-aligned window with >= ``min_count`` transactions.

    All of a user's accounts pool; the account column carries the user id.
    """
    wins = burst_windows(tx, size_ms, min_count)
    desc = F.format_string(f"%d transactions in {window_label(size_ms)} window by user %s",
                           F.col("transactions"), F.col("user_id"))
    alerts = build_alerts(
        wins, alert_type=S.TRANSACTION_BURST, severity="MEDIUM", account=F.col("user_id"), description=desc,
        id_parts=["user_id", "window_start"], timestamp=F.col("last_timestamp"),
        extra=[F.col("window_start")] if keep_window else None,
    )
    return alerts


def detect_unknown_device(auth: DataFrame, profiles: DataFrame, broadcast_max_rows: int | None = None) -> DataFrame:
    """One MEDIUM alert per auth event (any type) from a device outside the trusted list.

    Null devices and users without a current profile never alert; an empty
    trusted list flags every device.
    """
    hits = untrusted_devices(auth, profiles, broadcast_max_rows)
    desc = F.format_string("Login from unknown device: %s", F.col("device_id"))
    return build_alerts(
        hits, alert_type=S.UNKNOWN_DEVICE, severity="MEDIUM", account=F.col("user_id"), description=desc,
        id_parts=["partition", "offset", "event_id"], timestamp=F.col("timestamp"),
        latitude=F.col("latitude"), longitude=F.col("longitude"),
    )


def detect_password_change(auth: DataFrame) -> DataFrame:
    """One LOW alert per exact ``password_change`` event."""
    hits = filter_event_type(auth, S.PASSWORD_CHANGE_EVENT)
    desc = F.format_string("Password changed by user %s", F.col("user_id"))
    return build_alerts(
        hits, alert_type=S.PASSWORD_CHANGE, severity="LOW", account=F.col("user_id"), description=desc,
        id_parts=["partition", "offset", "event_id"], timestamp=F.col("timestamp"),
    )


def takeover_alerts(matches: DataFrame) -> DataFrame:
    """Alert rows for transactions already judged to be takeovers."""
    desc = F.format_string(
        "Account takeover: account=%s | device=%s | R$%s",
        F.col("account_id"), F.col("device_id"), money(F.col("amount")),
    )
    return build_alerts(
        matches, alert_type=S.ACCOUNT_TAKEOVER, severity="CRITICAL", account=F.col("account_id"),
        description=desc, id_parts=["partition", "offset", "transaction_id"], timestamp=F.col("timestamp"),
    )


def takeover_inputs(tx: DataFrame, auth: DataFrame, min_amount: float) -> tuple[DataFrame, DataFrame]:
    """Large transactions, and the login / password-change events of their users only.

    The semi-join keeps the as-of scan small; adaptive execution broadcasts the
    user set when it is small and falls back to a skew-aware shuffle join.
    """
    large = filter_amount(tx, min_amount, inclusive=True)
    relevant = auth.filter(F.col("event_type").isin(S.LOGIN, S.PASSWORD_CHANGE_EVENT))
    relevant = relevant.join(large.select("user_id"), "user_id", "left_semi")
    return large, relevant


def detect_account_takeover(tx: DataFrame, auth: DataFrame, min_amount: float = S.TAKEOVER_MIN_AMOUNT,
                            busy: list[int] | None = None) -> DataFrame:
    """CRITICAL alert per transaction >= ``min_amount`` when latest login < latest password change < it.

    State is as of the transaction's payload time and never expires; a newer
    login disarms the rule until the next password change.
    """
    large, relevant = takeover_inputs(tx, auth, min_amount)
    state = asof_auth_state(large, relevant, busy=busy)
    return takeover_alerts(filter_before(state, "last_login", "last_password_change", "timestamp"))


def draining_windows(wins: DataFrame, min_count: int, max_balance: float) -> DataFrame:
    """Windows with at least ``min_count`` rows and a balance below ``max_balance``."""
    return filter_windows(wins, min_count, max_balance)


def emptying_alerts(wins: DataFrame, min_count: int, max_balance: float, keep_window: bool) -> DataFrame:
    hits = draining_windows(wins, min_count, max_balance)
    desc = F.format_string(
        "Account drained: account=%s | user=%s | balance=R$%s in %d transactions",
        F.col("last_account_id"), F.col("user_id"), F.col("balance").cast("string"), F.col("transactions"),
    )
    return build_alerts(
        hits, alert_type=S.EMPTYING_ACCOUNT, severity="HIGH", account=F.col("last_account_id"), description=desc,
        id_parts=["user_id", "window_start"], timestamp=F.col("last_timestamp"),
        extra=[F.col("window_start"), F.col("window_end")] if keep_window else None,
    )


def detect_emptying_account(
    tx: DataFrame,
    size_ms: int = S.EMPTYING_WINDOW_MS,
    min_count: int = S.EMPTYING_MIN_COUNT,
    max_balance: float = S.EMPTYING_MAX_BALANCE,
    windows: str = "all",
    keep_window: bool = True,
) -> DataFrame:
    """HIGH alert per sliding window with >= ``min_count`` rows and balance < ``max_balance``.

    The balance is minus the exact cent sum; the account reported is the
    window's last transaction's.
    """
    return emptying_alerts(sliding_windows(tx, size_ms, windows), min_count, max_balance, keep_window)


def faraway_alerts(legs: DataFrame, max_kmh: float, legacy: bool) -> DataFrame:
    speed = F.col("legacy_speed") if legacy else F.col("speed_kmh")
    hits = legs.filter(speed.isNotNull() & ~F.isnan(speed) & (speed > F.lit(max_kmh)))
    desc = F.format_string("Impossible travel: %.0f km at %.0f km/h", F.col("distance_km"), speed)
    return build_alerts(
        hits, alert_type=S.FARAWAY_LOGIN, severity="HIGH", account=F.col("user_id"), description=desc,
        id_parts=["partition", "offset", "event_id", "previous_event_id"], timestamp=F.col("timestamp"),
        latitude=F.col("latitude"), longitude=F.col("longitude"),
    )


def detect_faraway_login(auth: DataFrame, max_kmh: float = S.FARAWAY_MAX_KMH, legacy_speed: bool = False,
                         busy: list[int] | None = None) -> DataFrame:
    """HIGH alert when two consecutive logins imply a speed above ``max_kmh``.

    ``legacy_speed`` uses the legacy unit (km per elapsed ms / 3600),
    which fires only above 1000 times the threshold in true km/h.
    """
    return faraway_alerts(travel_legs(consecutive_logins(auth, busy=busy)), max_kmh, legacy_speed)


def large_payments(tx: DataFrame) -> DataFrame:
    """The payments whose own amount can raise an alert, with default limits: a small part of all."""
    return filter_amount(tx, min(S.HIGH_AMOUNT_LIMIT, S.TAKEOVER_MIN_AMOUNT), inclusive=True)


def all_alerts(tx: DataFrame, auth: DataFrame, profiles: DataFrame, device_events: DataFrame | None = None, large: DataFrame | None = None) -> DataFrame:
    """UNION ALL of the seven rules with default parameters; one event may raise several alerts.

    ``device_events`` are the auth events to judge for unknown devices, by default all.
    ``large`` are the ``large_payments`` of ``tx`` if they are stored; two rules then needn't search all payments for them.
    Users with very many events are counted once, before the rules are planned.
    """
    busy = busy_keys([tx, auth], ["user_id"])
    large = tx if large is None else large
    parts = [
        detect_high_amount(large),
        detect_burst(tx),
        detect_unknown_device(auth if device_events is None else device_events, profiles),
        detect_password_change(auth),
        detect_account_takeover(large, auth, busy=busy),
        alert_columns(detect_emptying_account(tx)),
        detect_faraway_login(auth, busy=busy),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
