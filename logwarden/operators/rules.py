"""Threshold rules over tumbling buckets: brute force, port scan, HTTP error spike, address surge.

Every rule is one grouped aggregate followed by a filter, so Spark combines
per task before the shuffle (a hot address adds one partial row per task).
Rows without a time or address are left out by counting only complete rows,
not by filtering parsed columns (see ``timeseries.counts_by_key``).
Rules compare strictly (count > threshold); a burst split across a bucket
boundary can stay under the threshold in both buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import bucket_start
from .timeseries import distinct_lines

FINDING_COLUMNS = [
    "source", "rule_order", "alert_type", "severity", "timestamp", "source_ip",
    "event_count", "threshold", "unique_ports", "total_connections", "description",
]


def brute_force(events: DataFrame, threshold: int = 10, window_minutes: int = 5) -> DataFrame:
    """Addresses with more than ``threshold`` failed logins in one bucket of a source.

    Severity is CRITICAL above twice the threshold, else HIGH.
    """
    n = F.col("event_count")
    return (
        distinct_lines(
            events.where(F.col("action") == "failed_login"), "source", _bucket(window_minutes), "source_ip",
        )
        .groupBy("source", "timestamp", "source_ip")
        .agg(F.count_if(_complete("source_ip")).alias("event_count"))
        .where(n > F.lit(threshold))
        .select(
            "source",
            F.lit("brute_force_login").alias("alert_type"),
            F.when(n > F.lit(2 * threshold), "CRITICAL").otherwise("HIGH").alias("severity"),
            "timestamp",
            "source_ip",
            "event_count",
            F.lit(threshold).cast("bigint").alias("threshold"),
            F.format_string(
                "Detected %d failed logins from %s in %d min", n, F.col("source_ip"), F.lit(window_minutes)
            ).alias("description"),
        )
    )


def _port_scan_from(grouped: DataFrame, threshold: int) -> DataFrame:
    u = F.col("unique_ports")
    return grouped.where(u > F.lit(threshold)).select(
        "source",
        F.lit("port_scan").alias("alert_type"),
        F.lit("HIGH").alias("severity"),
        "timestamp",
        "source_ip",
        "unique_ports",
        "total_connections",
        F.format_string("Potential port scan: %d unique ports from %s", u, F.col("source_ip")).alias("description"),
    )


def _complete(*cols):
    cond = F.col("timestamp").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _bucket(window_minutes: int):
    return bucket_start(F.col("timestamp"), window_minutes).alias("timestamp")


def _per_ip_bucket(events: DataFrame, window_minutes: int):
    return distinct_lines(
        events, "source", _bucket(window_minutes), "source_ip", "port",
    ).groupBy("source", "timestamp", "source_ip")


def port_scan(events: DataFrame, threshold: int = 50, window_minutes: int = 60) -> DataFrame:
    """Addresses using more than ``threshold`` distinct client ports in one bucket (severity HIGH)."""
    grouped = _per_ip_bucket(events, window_minutes).agg(
        F.count_distinct("port").alias("unique_ports"),
        F.count_if(_complete("source_ip")).alias("total_connections"),
    )
    return _port_scan_from(grouped.where(F.col("total_connections") > 0), threshold)


def approx_port_scan(
    events: DataFrame, threshold: int = 50, window_minutes: int = 60, rsd: float = 0.01
) -> DataFrame:
    """port_scan with HyperLogLog++ distinct-port estimates (relative std ``rsd``)."""
    grouped = _per_ip_bucket(events, window_minutes).agg(
        F.approx_count_distinct("port", rsd).alias("unique_ports"),
        F.count_if(_complete("source_ip")).alias("total_connections"),
    )
    return _port_scan_from(grouped.where(F.col("total_connections") > 0), threshold)


def rule_findings(
    events: DataFrame,
    brute_force_enabled: bool = True,
    port_scan_enabled: bool = True,
    brute_force_threshold: int = 10,
    brute_force_window: int = 5,
    port_scan_threshold: int = 50,
    port_scan_window: int = 60,
) -> DataFrame:
    """All enabled rule findings in one table: brute force (rule_order 1), then port scan (2)."""
    parts = []
    if brute_force_enabled:
        parts.append(brute_force(events, brute_force_threshold, brute_force_window)
                     .withColumn("rule_order", F.lit(1)))
    if port_scan_enabled:
        parts.append(port_scan(events, port_scan_threshold, port_scan_window)
                     .withColumn("rule_order", F.lit(2)))
    if not parts:
        return empty_findings(events)
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return _finding_schema(union)


def _finding_schema(df: DataFrame) -> DataFrame:
    types = {
        "rule_order": "int", "event_count": "bigint", "threshold": "bigint",
        "unique_ports": "bigint", "total_connections": "bigint",
    }
    cols = []
    for c in FINDING_COLUMNS:
        col = F.col(c) if c in df.columns else F.lit(None)
        cols.append(col.cast(types.get(c, "timestamp_ntz" if c == "timestamp" else "string")).alias(c))
    return df.select(*cols)


def empty_findings(events: DataFrame) -> DataFrame:
    return _finding_schema(brute_force(events).where(F.lit(False)).withColumn("rule_order", F.lit(1)))


def http_error_spike(events: DataFrame, threshold: int = 50, window_minutes: int = 5) -> DataFrame:
    """Buckets where a source answers more than ``threshold`` requests with status 400-599 (WARNING)."""
    st = F.col("status")
    n = F.col("error_count")
    return (
        distinct_lines(events, "source", _bucket(window_minutes), "status")
        .groupBy("source", "timestamp")
        .agg(F.count_if(_complete("status") & (st >= 400) & (st <= 599)).alias("error_count"))
        .where(n > F.lit(threshold))
        .select(
            "source",
            F.lit("http_error_spike").alias("alert_type"),
            F.lit("WARNING").alias("severity"),
            "timestamp",
            "error_count",
            F.lit(threshold).cast("bigint").alias("threshold"),
            F.format_string("Detected %d HTTP errors in %d min", n, F.lit(window_minutes)).alias("description"),
        )
    )


def _surge(events: DataFrame, distinct_ips, threshold: int, window_minutes: int) -> DataFrame:
    return (
        distinct_lines(events, "source", _bucket(window_minutes), "source_ip")
        .groupBy("source", "timestamp")
        .agg(distinct_ips.alias("unique_ips"), F.count_if(_complete()).alias("events"))
        .where((F.col("events") > 0) & (F.col("unique_ips") > F.lit(threshold)))
        .select(
            "source",
            F.lit("unique_ip_surge").alias("alert_type"),
            F.lit("WARNING").alias("severity"),
            "timestamp",
            "unique_ips",
            "events",
        )
    )


def unique_ip_surge(events: DataFrame, threshold: int = 100, window_minutes: int = 60) -> DataFrame:
    """Buckets where a source sees more than ``threshold`` distinct client addresses (WARNING)."""
    return _surge(events, F.count_distinct("source_ip"), threshold, window_minutes)


def approx_unique_ip_surge(
    events: DataFrame, threshold: int = 100, window_minutes: int = 60, rsd: float = 0.01
) -> DataFrame:
    """unique_ip_surge with HyperLogLog++ distinct-address estimates."""
    return _surge(events, F.approx_count_distinct("source_ip", rsd), threshold, window_minutes)
