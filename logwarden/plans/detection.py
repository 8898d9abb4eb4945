"""Detection plans: events to scored series, findings and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import features as fe
from ..operators import forest as fo
from ..operators import rules
from ..operators.statistical import iqr_anomalies, score_counts, zscore_anomalies
from ..operators.timeseries import count_statistics, counts_by_ip
from ..session import materialize

ML_WINDOW_MINUTES = 5
# What the detectors read of an event, and the line it comes from.
DETECTOR_COLUMNS = ["source", "file_path", "line_no", "timestamp", "source_ip", "action", "port", "status"]


def statistical_detection(
    events: DataFrame, method: str = "zscore", threshold: float = 3.0, window_minutes: int = 5,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Count events by address and bucket, then score with the named detector per source.

    ``counts`` are the events' bucket counts, where they are stored already.
    """
    if counts is None:
        counts = materialize(counts_by_ip(events, window_minutes))
    return score_counts(counts, method, threshold)


def ml_features(counts: DataFrame) -> DataFrame:
    """time_features plus their per-source standardised columns."""
    feats = fe.time_features(materialize(counts))
    return fe.apply_scaling(feats, fe.scaling_parameters(feats))


def ml_detection(events: DataFrame, contamination: float = 0.05, seed: int = 42,
                 counts: DataFrame | None = None) -> DataFrame:
    """Five-minute counts, time features, scaling and the isolation forest, each source on its own.

    ``counts`` are the events' five-minute counts, where they are stored already.
    """
    if counts is None:
        counts = counts_by_ip(events, ML_WINDOW_MINUTES)
    return fo.isolation_forest(ml_features(counts), contamination=contamination, seed=seed)


def detection_matrix(events: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Per bucket and address: z-score, IQR, brute-force and forest flags side by side.

    The counts are shared by every detector; statistics are computed once.
    """
    counts = materialize(counts_by_ip(events, 5))
    stats = materialize(count_statistics(counts))
    scored = zscore_anomalies(counts, 3.0, stats).withColumnRenamed("is_anomaly", "z_flag")
    scored = iqr_anomalies(scored, stats).withColumnRenamed("is_anomaly", "iqr_flag")
    bf = rules.brute_force(events).select("source", "timestamp", "source_ip", F.lit(True).alias("brute_force_flag"))
    ml = fo.isolation_forest(ml_features(counts), contamination).select(
        "source", "timestamp", "source_ip", F.col("is_anomaly").alias("ml_flag")
    )
    key = ["source", "timestamp", "source_ip"]
    return (
        scored.join(bf, key, "left").join(ml, key, "left")
        .select(
            *key, "event_count", "z_flag", "iqr_flag",
            F.coalesce(F.col("brute_force_flag"), F.lit(False)).alias("brute_force_flag"),
            F.coalesce(F.col("ml_flag"), F.lit(False)).alias("ml_flag"),
        )
    )


def statistical_alerts(events: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Flagged bucket counts as de-duplicated, numbered WARNING alerts."""
    flagged = al.anomalies_to_alerts(statistical_detection(events))
    return al.assign_alert_ids(al.dedup_alerts(flagged, window_seconds))


def brute_force_alerts(events: DataFrame, threshold: int = 10, window_minutes: int = 5) -> DataFrame:
    """Brute-force findings as alerts, without de-duplication."""
    return al.findings_to_alerts(rules.brute_force(events, threshold, window_minutes)).drop("count_source_ip")


def run_alerts(
    events: DataFrame, window_seconds: int = 300, include_statistical: bool = False
) -> DataFrame:
    """Rule findings (and, if asked, statistical alerts) de-duplicated and numbered."""
    alerts = al.findings_to_alerts(rules.rule_findings(events))
    if include_statistical:
        alerts = alerts.unionByName(al.anomalies_to_alerts(statistical_detection(events)))
    return al.assign_alert_ids(al.dedup_alerts(alerts, window_seconds))
