"""The stored alert table: de-duplication against it, and merging a run into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .alerts import dedup_alerts
from .reports import NUMERIC_DETAIL_KEYS, map_to_json

STORE_COLUMNS = [
    "run_id", "alert_id", "alert_type", "severity", "rule_severity", "ts", "source_ip",
    "details", "context", "written_at",
]


def dedup_with_alert_history(alerts: DataFrame, history: DataFrame, window_seconds: int = 300) -> DataFrame:
    """dedup_alerts with the distinct stored alerts already kept (they win ties and are not returned)."""
    prior = history.select("alert_type", "source_ip", F.col("ts").alias("timestamp")).distinct()
    return dedup_alerts(alerts, window_seconds, prior=prior)


def alerts_as_store_rows(alerts: DataFrame, run_id: int, written_at: str) -> DataFrame:
    """A run's alerts in the store's layout, details and context as JSON text."""
    return alerts.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        "alert_id", "alert_type", "severity", "rule_severity",
        F.col("timestamp").alias("ts"),
        "source_ip",
        map_to_json(F.col("details"), NUMERIC_DETAIL_KEYS).alias("details"),
        map_to_json(F.col("context")).alias("context"),
        F.lit(written_at).cast("timestamp_ntz").alias("written_at"),
    )


def unmatched_alerts(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """New store rows with no stored row of the same alert_type, source_ip (null equals null) and ts."""
    s = stored.select("alert_type", "source_ip", "ts").distinct()
    cond = [
        new_rows["alert_type"] == s["alert_type"],
        new_rows["source_ip"].eqNullSafe(s["source_ip"]),
        new_rows["ts"] == s["ts"],
    ]
    return new_rows.join(s, cond, "left_anti")
