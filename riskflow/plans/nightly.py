"""Nightly runs that append each day's new alerts to one lasting alert table."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.plans import detectors
from riskflow.schemas import ALERT_COLUMNS
from riskflow.session import run_folder
from riskflow.settings import BURST_WINDOW_MS, EMPTYING_WINDOW_MS, LOGIN, PASSWORD_CHANGE_EVENT, UNKNOWN_DEVICE

CONTENT = [c for c in ALERT_COLUMNS if c != "alert_id"]

# Column with the day of arrival, for tables that are stored by it.
ARRIVAL_DAY = "arrival_day"

# A window that ends at some time or later has no record from longer before, nor one that tells where it starts.
REACH_MS = max(BURST_WINDOW_MS, EMPTYING_WINDOW_MS) + 1


def arrival_date(record_time: str = "record_time") -> Column:
    """UTC date on which a record reached its topic, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(record_time) / 86400).cast("int"))


def saved(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    folder = run_folder(rows.sparkSession, name)
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_arrival_day(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """These columns of the records and the day of arrival, which tables stored ``by_arrival_day`` have already."""
    return rows.select(*columns, ARRIVAL_DAY if ARRIVAL_DAY in rows.columns else arrival_date().alias(ARRIVAL_DAY))


def by_arrival_day(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The records stored by day of arrival: runs over them read only the days, and the times within a day, that they need."""
    return saved(with_arrival_day(rows, columns), "records_by_day", ARRIVAL_DAY)


def surplus(raised: DataFrame, held: DataFrame) -> DataFrame:
    """Alerts in ``raised`` beyond those in ``held``, copies counted; alerts agree if all columns but the id do."""
    both = raised.select(*ALERT_COLUMNS, F.lit(1).alias("side")).unionByName(held.select(*ALERT_COLUMNS, F.lit(0).alias("side")))
    counts = both.groupBy(*ALERT_COLUMNS).agg(F.count_if(F.col("side") == 1).alias("raised"), F.count_if(F.col("side") == 0).alias("held"))
    same = Window.partitionBy(*CONTENT)
    fresh = F.greatest(F.col("raised") - F.col("held"), F.lit(0))
    before = F.coalesce(F.sum("fresh").over(same.orderBy("alert_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    missing = F.sum("raised").over(same) - F.sum("held").over(same)
    added = counts.withColumn("fresh", fresh).withColumn("added", F.greatest(F.least("fresh", missing - before), F.lit(0)))
    return added.filter("added > 0").select(*ALERT_COLUMNS, F.explode(F.sequence(F.lit(1), "added")).alias("copy")).drop("copy")


def nightly_run(tx: DataFrame, auth: DataFrame, profiles: DataFrame, day: date, path: str, resumed: bool = False) -> None:
    """Append to the alert table at ``path`` what the rules raise by the end of ``day`` and the table lacks.

    Every rule looks at one user at a time, so only users with records that
    arrived that day are scored again; others can't raise anything new, and
    neither their history nor their stored alerts go further than the scan.

    ``resumed`` says that the table has the alerts of all that arrived on
    earlier days.  A record changes no alert from before its own time, so a
    user is then scored only from their earliest new record on, with the last
    login and password change before it.  The work of a run thus follows the
    records of its day, not the length of the history.

    ``profiles`` are those at the end of the day. An auth event is judged for
    unknown devices only on the day that it arrived. Stored alerts are never
    changed or removed, and a repeated run adds nothing.

    For runs over many days, ``tx`` and ``auth`` are best stored
    ``by_arrival_day``.
    """
    spark, at = tx.sparkSession, F.col("timestamp")
    midnight = (day - date(1970, 1, 1)).days * 86_400_000
    tx, auth = with_arrival_day(tx, detectors.TX_COLUMNS), with_arrival_day(auth, detectors.AUTH_COLUMNS)
    today, arrived = F.col(ARRIVAL_DAY) == F.lit(day), F.col(ARRIVAL_DAY) <= F.lit(day)
    known_tx, known_auth, new_auth = tx.where(arrived).drop(ARRIVAL_DAY), auth.where(arrived).drop(ARRIVAL_DAY), auth.where(today).drop(ARRIVAL_DAY)

    new = tx.where(today).select("user_id", "timestamp").union(new_auth.select("user_id", "timestamp"))
    since = new.groupBy(F.col("user_id").alias("active")).agg(F.min(F.when(F.lit(resumed), at)).alias("since"))
    # a saved table: Spark knows the size of its parts, and broadcasts the few users with records from before the day
    users = saved(since.withColumn("late", F.coalesce(F.col("since") < midnight, F.lit(True)).cast("int")), "active_users", "late")
    late = users.where("late = 1")
    oldest, unbounded = late.agg(F.min("since"), F.count_if(F.col("since").isNull())).first()

    def of_active_users(rows: DataFrame, when: Column, who: DataFrame = users) -> DataFrame:
        return rows.join(who, F.col("user_id").eqNullSafe(F.col("active")) & when, "left_semi")

    def recent(rows: DataFrame, reach: int = 0) -> DataFrame:
        """Rows from ``reach`` milliseconds before a user's earliest new record on; old rows are only joined to late users."""
        when, old = F.col("since").isNull() | (at >= F.col("since") - reach), at < midnight - reach
        new_rows = of_active_users(rows.where(~old), when)
        if not unbounded and oldest is None:  # nobody is late
            return new_rows
        if not unbounded:  # a limit for the scan, which skips what is older than any late user needs
            old = old & (at >= oldest - reach)
        return new_rows.unionByName(of_active_users(rows.where(old), when, late))

    before = of_active_users(known_auth.where(F.col("event_type").isin(LOGIN, PASSWORD_CHANGE_EVENT)), at < F.col("since") - REACH_MS)
    last = before.groupBy("user_id", "event_type").agg(F.max_by(F.struct(*known_auth.columns), F.struct("timestamp", "offset")).alias("r")).select("r.*")
    payments, events = saved(recent(known_tx, REACH_MS), "payments"), saved(recent(known_auth, REACH_MS).unionByName(last), "events")
    raised = of_active_users(detectors.all_alerts(payments, events, profiles, device_events=new_auth), F.col("since").isNull() | (at >= F.col("since")))
    try:
        table = spark.read.parquet(path)
        held = recent(table.filter(~F.col("alert_type").eqNullSafe(UNKNOWN_DEVICE) | (F.col("run_date") == F.lit(day))))
    except AnalysisException:  # the first run starts the table
        held = raised.limit(0)
    surplus(raised, held).withColumn("run_date", F.lit(day)).write.mode("append").parquet(path)
