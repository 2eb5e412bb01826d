"""Alerts on bursts of statements that a user is not authorized to run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.access.permissions import PERMISSION_COLUMNS
from tillhouse.functions.predicates import all_not_null
from tillhouse.sources.store import TableStore
from tillhouse.streaming.runtime import (
    KeyedTable,
    get_checkpoint_location,
    join_stored_table,
    deduplicate_arrow_batches,
)

GRANTED_RIGHTS = "granted_rights"
LATE_EVENTS_FOLDER = "late_events"
DENIAL_ALERTS = KeyedTable("denial_alerts", key=("user_name", "window_start"))

BURST_WINDOW = "10 minutes"
BURST_DENIAL_THRESHOLD = 3
ALLOWED_LATENESS_HOURS = 24

# The watermark only evicts state. Its delay exceeds the allowed lateness to keep on-time events.
_WATERMARK_DELAY = f"{ALLOWED_LATENESS_HOURS + 1} hours"


def detect_denial_bursts(access_log_df: DataFrame, store: TableStore) -> DataFrame:
    """Return per-user windows that reach the denial threshold, using stored ``granted_rights``.

    ``access_log_df`` must arrive in ``received_at`` order. An alert is emitted as soon as the
    threshold is reached, and updated while its window is open.
    """
    on_time_df = access_log_df.where(all_not_null("user_name") & ~_is_late()).drop(
        "received_at"
    )
    events_df = _with_utc_watermark(
        deduplicate_arrow_batches(on_time_df), "event_time"
    ).dropDuplicates(["event_id", "clock"])
    with_grants_df = join_stored_table(
        events_df, store, GRANTED_RIGHTS, PERMISSION_COLUMNS, "event_id"
    )
    # Spark uses the minimum of the two watermarks. These null-user rows keep it behind the
    # arrival time, so a single future-dated event cannot close windows early.
    arrival_times_df = _with_utc_watermark(access_log_df, "received_at").select("clock")
    return (
        with_grants_df.select("user_name", "clock", F.isnull("granted").alias("denied"))
        .unionByName(arrival_times_df, allowMissingColumns=True)
        .groupBy("user_name", F.window("clock", BURST_WINDOW))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("denied").alias("denied_count"),
        )
        .where(F.col("denied_count") >= BURST_DENIAL_THRESHOLD)
        .select(
            "user_name",
            _to_timestamp_ntz(F.col("window.start")).alias("window_start"),
            "event_count",
            "denied_count",
        )
    )


def write_late_events(access_log_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append events that exceed the allowed lateness to the ``late_events`` folder."""
    return (
        access_log_df.where(_is_late())
        .writeStream.format("parquet")
        .options(
            path=f"{store.root.path}/{LATE_EVENTS_FOLDER}",
            checkpointLocation=get_checkpoint_location(store, LATE_EVENTS_FOLDER),
        )
    )


def _is_late() -> Column:
    allowed_lateness = F.make_dt_interval(hours=F.lit(ALLOWED_LATENESS_HOURS))
    return F.col("received_at") > F.col("event_time") + allowed_lateness


def _with_utc_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """Add a watermarked ``clock`` column from ``time_col``, read as UTC in any session time zone."""
    epoch_micros = (F.col(time_col) - _epoch()).cast("decimal(20,6)") * 1_000_000
    timestamp = F.timestamp_micros(epoch_micros.cast("bigint"))
    return df.withColumn("clock", timestamp).withWatermark("clock", _WATERMARK_DELAY)


def _to_timestamp_ntz(timestamp: Column) -> Column:
    return _epoch() + F.make_dt_interval(secs=F.unix_seconds(timestamp))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")
