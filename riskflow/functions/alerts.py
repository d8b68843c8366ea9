"""Alert records: repeatable ids, descriptions and the nine-column projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.schemas import ALERT_COLUMNS


def stable_id(*parts: Column | str) -> Column:
    """A UUID-shaped id hashed from the given columns.

    The same input gives the same id on every run, so replays and restarts can
    de-duplicate; 128 bits of SHA-256 keep collisions negligible at any volume.
    Parts are joined by the unit separator (U+001F); a null part becomes the
    record separator (U+001E), so nulls never collide with text.
    """
    cols = [F.coalesce(F.col(p).cast("string") if isinstance(p, str) else p.cast("string"), F.lit("\u001e"))
            for p in parts]
    h = F.sha2(F.concat_ws("\u001f", *cols), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def build_alerts(
    df: DataFrame,
    *,
    alert_type: str,
    severity: str,
    account: Column,
    description: Column,
    id_parts: list,
    timestamp: Column,
    latitude: Column | None = None,
    longitude: Column | None = None,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Project rule matches onto the alert schema, optionally keeping extra columns."""
    cols = [
        stable_id(F.lit(alert_type), *id_parts).alias("alert_id"),
        account.cast("string").alias("account_id"),
        F.lit(severity).alias("severity"),
        F.lit(alert_type).alias("alert_type"),
        F.col("user_id").cast("string").alias("user_id"),
        description.alias("description"),
        timestamp.cast("bigint").alias("timestamp"),
        (latitude if latitude is not None else F.lit(None)).cast("double").alias("latitude"),
        (longitude if longitude is not None else F.lit(None)).cast("double").alias("longitude"),
    ]
    return df.select(*cols, *(extra or []))


def alert_columns(df: DataFrame) -> DataFrame:
    """Keep only the nine alert columns, in order."""
    return df.select(*ALERT_COLUMNS)


def money(amount: Column) -> Column:
    """Two decimals, rounding half up, as the alert texts print amounts."""
    return F.format_string("%.2f", amount.cast("double"))


def window_label(size_ms: int) -> str:
    """'5-minute' for a 300000 ms window."""
    minutes = size_ms / 60000
    return f"{int(minutes)}-minute" if minutes == int(minutes) else f"{minutes:g}-minute"
