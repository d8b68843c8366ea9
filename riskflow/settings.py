"""Default rule thresholds and layout constants.

Every rule takes these as keyword parameters; the values here are the
defaults the product ships with.
"""

# Rule thresholds (amounts in reais, times in epoch milliseconds).
HIGH_AMOUNT_LIMIT = 50000.0
BURST_WINDOW_MS = 5 * 60 * 1000
BURST_MIN_COUNT = 5
TAKEOVER_MIN_AMOUNT = 5000.0
EMPTYING_WINDOW_MS = 10 * 60 * 1000
EMPTYING_MIN_COUNT = 3
EMPTYING_MAX_BALANCE = -1000
EMPTYING_GRACE_MS = 2 * 60 * 1000
FARAWAY_MAX_KMH = 900.0

# Mean Earth radius used by the haversine distance, in metres.
EARTH_RADIUS_M = 6371000.0

# Alert severities shown on the dashboard, most severe first.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Alert types raised by the seven rules.
HIGH_VALUE_TRANSACTION = "HIGH_VALUE_TRANSACTION"
TRANSACTION_BURST = "TRANSACTION_BURST"
UNKNOWN_DEVICE = "UNKNOWN_DEVICE"
PASSWORD_CHANGE = "PASSWORD_CHANGE"
ACCOUNT_TAKEOVER = "ACCOUNT_TAKEOVER"
EMPTYING_ACCOUNT = "EMPTYING_ACCOUNT"
FARAWAY_LOGIN = "FARAWAY_LOGIN"

# Auth event types the rules react to (compared exactly).
LOGIN = "login"
PASSWORD_CHANGE_EVENT = "password_change"

# Topic names.
TRANSACTIONS_TOPIC = "transactions.raw"
AUTH_TOPIC = "auth.events"
ALERTS_TOPIC = "fraud.events"
PROFILES_TOPIC = "clients.profiles"

# Keys with more rows than this are split in ordered scans; others are small enough for one task.
BUSY_ROWS = 200_000
# Sliding windows are computed over about this many transactions in each task.
WINDOW_TASK_ROWS = 100_000
# Busy users are processed in (key, time bucket) partitions, so each is spread over many tasks.
SCAN_BUCKET_MS = 60 * 1000
# Same idea for per-topic-partition scans in arrival (offset) order.
OFFSET_BLOCK = 1 << 20
