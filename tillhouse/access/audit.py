"""Audit the access log against the current grants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.access.permissions import (
    PERMISSION_COLUMNS,
    Policy,
    resolve_direct_permissions,
    resolve_principal_permissions,
)
from tillhouse.operators.joins import lookup

LOOKBACK_DAYS = 30


def granted_rights(policy: Policy) -> DataFrame:
    """Return each (user, table, privilege) covered by a grant, with ``granted`` set to true."""
    return resolve_principal_permissions(policy).select(
        *PERMISSION_COLUMNS, F.lit(True).alias("granted")
    )


def check_event_permissions(log_df: DataFrame, policy: Policy) -> DataFrame:
    """Deduplicate access log events and flag whether a grant covers each one."""
    events_df = log_df.select("event_id", "event_time", *PERMISSION_COLUMNS).distinct()
    return lookup(events_df, granted_rights(policy), PERMISSION_COLUMNS).fillna(
        {"granted": False}
    )


def find_unused_permissions(
    log_df: DataFrame, policy: Policy, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return permissions that were not used within ``lookback_days`` of the latest log event."""
    usage_df = log_df.groupBy(*PERMISSION_COLUMNS).agg(
        F.count_distinct("event_id").alias("earlier_uses"),
        F.max("event_time").alias("last_used"),
    )
    cutoff = log_df.agg(
        F.max("event_time") - F.make_dt_interval(F.lit(lookback_days))
    ).scalar()
    return (
        resolve_direct_permissions(policy)
        .select(*PERMISSION_COLUMNS)
        .join(usage_df, PERMISSION_COLUMNS, "left")
        .where(F.isnull("last_used") | (F.col("last_used") <= cutoff))
        .fillna({"earlier_uses": 0})
    )
