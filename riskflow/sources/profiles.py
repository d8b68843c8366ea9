"""Client profiles: the compacted changelog, its history, and exported client files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.operators.scan import prefix_scan
from riskflow.schemas import PROFILE_VALUE_SCHEMA
from riskflow.settings import OFFSET_BLOCK


def empty_strings() -> Column:
    return F.array().cast("array<string>")


PROFILE_COLUMNS = ["user_id", "accounts", "trusted_devices", "home_ip", "home_latitude", "home_longitude"]


def decode_profile(value: Column) -> list[Column]:
    """Profile fields from a camelCase JSON value; a null or missing trusted list reads as empty."""
    p = F.from_json(value, PROFILE_VALUE_SCHEMA)
    return [
        p["accounts"].alias("accounts"),
        F.coalesce(p["trustedDevices"], empty_strings()).alias("trusted_devices"),
        p["homeIp"].alias("home_ip"),
        p["homeLatitude"].alias("home_latitude"),
        p["homeLongitude"].alias("home_longitude"),
    ]


def latest_records(changelog: DataFrame) -> DataFrame:
    """The highest (partition, offset) record per key, deletions included.

    ``max_by`` is a partial aggregate, so repeated keys combine map-side.
    """
    rec = F.struct("value", "partition", "offset", "record_time")
    return changelog.groupBy("key").agg(F.max_by(rec, F.struct("partition", "offset")).alias("r")).select(
        F.col("key"), F.col("r.value").alias("value"), F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"), F.col("r.record_time").alias("record_time"),
    )


def current_profiles(changelog: DataFrame) -> DataFrame:
    """One current profile per user; a key whose latest value is null is deleted.

    Keys compare exactly and the userId inside the value is not used.
    """
    latest = latest_records(changelog).filter(F.col("value").isNotNull())
    return latest.select(F.col("key").alias("user_id"), *decode_profile(F.col("value")), "offset", "record_time")


def profile_versions(changelog: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Every version of every profile with the arrival times it was current between.

    Version numbers and the next record's arrival come from two offset-blocked
    scans (forward and backward), so a key with a huge history is split.
    """
    rows = changelog.select("key", "value", "partition", "offset", "record_time")
    fwd = prefix_scan(
        rows.withColumn("_o", F.col("offset")), ["key"],
        F.struct(F.col("partition"), F.floor(F.col("offset") / F.lit(offset_block))),
        ["partition", "_o"], [("version", "sum", F.lit(1))],
    )
    back = prefix_scan(
        fwd.withColumn("_np", -F.col("partition")).withColumn("_no", -F.col("offset")), ["key"],
        F.struct(F.col("_np"), -F.floor(F.col("offset") / F.lit(offset_block)) - 1),
        ["_np", "_no"],
        [("valid_to", "last", F.col("record_time")), ("_later", "sum", F.lit(1))],
        frame="exclusive",
    )
    deleted = F.col("value").isNull()
    fields = decode_profile(F.col("value"))
    return back.select(
        F.col("key").alias("user_id"), "partition", "offset",
        F.col("version").cast("int").alias("version"),
        F.col("record_time").alias("valid_from"),
        "valid_to",
        deleted.alias("deleted"),
        *[F.when(~deleted, f).alias(name) for f, name in zip(fields, PROFILE_COLUMNS[1:])],
        (F.col("_later") == 0).alias("current"),
    )


def load_clients(files: DataFrame, fill_coordinates: bool = True) -> DataFrame:
    """One row per client entry of each exported file, with the file's name and time.

    Absent home coordinates become 0.0 (each independently), so every loaded
    profile has a home point.  ``entry`` is the position inside the file.
    """
    flat = files.select("file_name", "generated_at", F.posexplode("clients").alias("entry", "c"))
    lat, lon = F.col("c.home_latitude"), F.col("c.home_longitude")
    if fill_coordinates:
        lat, lon = F.coalesce(lat, F.lit(0.0)), F.coalesce(lon, F.lit(0.0))
    return flat.select(
        "file_name", "generated_at",
        F.col("c.user_id").alias("user_id"),
        F.col("c.accounts").alias("accounts"),
        F.col("c.trusted_devices").alias("trusted_devices"),
        F.col("c.home_ip").alias("home_ip"),
        lat.alias("home_latitude"),
        lon.alias("home_longitude"),
        "entry",
    )


def validate_client_files(files: DataFrame) -> DataFrame:
    """Files whose declared client count differs from the clients they list."""
    listed = F.when(F.col("clients").isNull(), F.lit(0)).otherwise(F.size("clients"))
    return files.select(
        "file_name", F.col("total_clients").alias("declared"), listed.cast("int").alias("listed")
    ).filter(~F.col("declared").eqNullSafe(F.col("listed")))


def upsert_profiles(files: DataFrame, changelog: DataFrame) -> DataFrame:
    """Merge exported client files with the changelog; changelog updates and deletions win.

    Base rows come from the newest file listing each user (generated_at as an
    instant, then file name, then the later entry).  Every user with a
    changelog record takes its current changelog profile, or disappears if the
    changelog deleted it.
    """
    clients = load_clients(files)
    rank = F.struct(F.expr("try_cast(generated_at AS TIMESTAMP)"), F.col("file_name"), F.col("entry"))
    row = F.struct(*PROFILE_COLUMNS[1:])
    base = clients.groupBy("user_id").agg(F.max_by(row, rank).alias("r")).select("user_id", "r.*")
    latest = latest_records(changelog)
    from_changelog = latest.filter(F.col("value").isNotNull()).select(
        F.col("key").alias("user_id"), *decode_profile(F.col("value")), F.lit("changelog").alias("source")
    )
    only_files = base.join(latest.select(F.col("key").alias("user_id")), "user_id", "left_anti")
    return from_changelog.unionByName(only_files.withColumn("source", F.lit("file")))
