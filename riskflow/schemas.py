"""Fixed record schemas (snake_case columns) and their wire (camelCase) names."""

from pyspark.sql import types as T

TRANSACTION_FIELDS = [
    ("transaction_id", "transactionId", T.StringType()),
    ("account_id", "accountId", T.StringType()),
    ("user_id", "userId", T.StringType()),
    ("type", "type", T.StringType()),
    ("amount", "amount", T.DoubleType()),
    ("device_id", "deviceId", T.StringType()),
    ("ip_address", "ipAddress", T.StringType()),
    ("destination_account", "destinationAccount", T.StringType()),
    ("timestamp", "timestamp", T.LongType()),
]

AUTH_FIELDS = [
    ("event_id", "eventId", T.StringType()),
    ("user_id", "userId", T.StringType()),
    ("event_type", "eventType", T.StringType()),
    ("device_id", "deviceId", T.StringType()),
    ("ip_address", "ipAddress", T.StringType()),
    ("latitude", "latitude", T.DoubleType()),
    ("longitude", "longitude", T.DoubleType()),
    ("timestamp", "timestamp", T.LongType()),
    ("known_devices", "knownDevices", T.ArrayType(T.StringType())),
    ("recent_failed_attempts", "recentFailedAttempts", T.IntegerType()),
]

ALERT_FIELDS = [
    ("alert_id", "alertId", T.StringType()),
    ("account_id", "accountId", T.StringType()),
    ("severity", "severity", T.StringType()),
    ("alert_type", "alertType", T.StringType()),
    ("user_id", "userId", T.StringType()),
    ("description", "description", T.StringType()),
    ("timestamp", "timestamp", T.LongType()),
    ("latitude", "latitude", T.DoubleType()),
    ("longitude", "longitude", T.DoubleType()),
]

PROFILE_FIELDS = [
    ("user_id", "userId", T.StringType()),
    ("accounts", "accounts", T.ArrayType(T.StringType())),
    ("trusted_devices", "trustedDevices", T.ArrayType(T.StringType())),
    ("home_ip", "homeIp", T.StringType()),
    ("home_latitude", "homeLatitude", T.DoubleType()),
    ("home_longitude", "homeLongitude", T.DoubleType()),
]

TOPIC_POSITION = [
    ("partition", T.IntegerType()),
    ("offset", T.LongType()),
    ("record_time", T.TimestampType()),
]


def struct_of(fields, wire: bool = False, extra=()) -> T.StructType:
    """A StructType from (snake, camel, type) triples, by snake or wire names."""
    cols = [T.StructField(camel if wire else snake, dtype, True) for snake, camel, dtype in fields]
    cols += [T.StructField(name, dtype, True) for name, dtype in extra]
    return T.StructType(cols)


TRANSACTION_SCHEMA = struct_of(TRANSACTION_FIELDS, extra=TOPIC_POSITION)
AUTH_SCHEMA = struct_of(AUTH_FIELDS, extra=TOPIC_POSITION)
ALERT_SCHEMA = struct_of(ALERT_FIELDS)
PROFILE_VALUE_SCHEMA = struct_of(PROFILE_FIELDS, wire=True)

ALERT_COLUMNS = [snake for snake, _, _ in ALERT_FIELDS]
TRANSACTION_COLUMNS = [snake for snake, _, _ in TRANSACTION_FIELDS]
AUTH_COLUMNS = [snake for snake, _, _ in AUTH_FIELDS]

PROFILE_CHANGELOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    *[T.StructField(n, t) for n, t in TOPIC_POSITION],
])

RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    *[T.StructField(n, t) for n, t in TOPIC_POSITION],
])

CLIENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("accounts", T.ArrayType(T.StringType())),
    T.StructField("trusted_devices", T.ArrayType(T.StringType())),
    T.StructField("home_ip", T.StringType()),
    T.StructField("home_latitude", T.DoubleType()),
    T.StructField("home_longitude", T.DoubleType()),
])

CLIENT_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("total_clients", T.IntegerType()),
    T.StructField("clients", T.ArrayType(CLIENT_SCHEMA)),
])

# The JSON document of one exported client file, as written by the exporter.
CLIENT_DOCUMENT_SCHEMA = T.StructType([f for f in CLIENT_FILE_SCHEMA.fields if f.name != "file_name"])
