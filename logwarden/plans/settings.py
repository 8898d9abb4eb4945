"""A detection run whose detectors, windows, thresholds and reports the user sets."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import reports as rp
from ..operators import rules
from . import detection as dp


@dataclass(frozen=True)
class RunSettings:
    """Windows are minutes, ``dedup_seconds`` is the time in which a repeated alert is dropped."""

    statistical: bool = True
    statistical_method: str = "zscore"
    statistical_window: int = 5
    zscore_threshold: float = 3.0
    forest: bool = True
    contamination: float = 0.05
    brute_force: bool = True
    brute_force_threshold: int = 10
    brute_force_window: int = 5
    port_scan: bool = True
    port_scan_threshold: int = 50
    port_scan_window: int = 60
    http_error_spike: bool = True
    http_error_threshold: int = 50
    http_error_window: int = 5
    dedup_seconds: int = 300
    min_severity: str = "WARNING"
    report_formats: tuple[str, ...] = ("text", "json", "csv")

    def check(self) -> None:
        """Raise ValueError for settings no run can use."""
        if self.statistical_method not in ("zscore", "iqr"):
            raise ValueError(f"unknown statistical method {self.statistical_method!r}")
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be in (0, 0.5]")
        if self.min_severity not in al.SEVERITY_RANK:
            raise ValueError(f"unknown severity {self.min_severity!r}")
        if unknown := set(self.report_formats) - {"text", "json", "csv"}:
            raise ValueError(f"unknown report formats {sorted(unknown)}")
        windows = (self.statistical_window, self.brute_force_window, self.port_scan_window, self.http_error_window)
        if min(*windows, self.dedup_seconds) <= 0:
            raise ValueError("windows must be longer than nothing")


def _findings(events: DataFrame, s: RunSettings) -> DataFrame:
    found = [rules.rule_findings(
        events, s.brute_force, s.port_scan, s.brute_force_threshold, s.brute_force_window,
        s.port_scan_threshold, s.port_scan_window,
    )]
    if s.http_error_spike:
        found.append(rules.http_error_spike(events, s.http_error_threshold, s.http_error_window)
                     .withColumn("source_ip", F.lit(None).cast("string")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def configured_run(events: DataFrame, settings: RunSettings, out_dir: str) -> DataFrame:
    """Flagged counts of the enabled detectors and reported alerts of the enabled rules, in one table.

    The scored series, the alerts and the reports are written under ``out_dir``. No detector reads another's
    result, so switching one off removes its own rows only.
    """
    settings.check()
    spark = events.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    series = {}
    if settings.statistical:
        series["statistical"] = dp.statistical_detection(
            events, settings.statistical_method, settings.zscore_threshold, settings.statistical_window)
    if settings.forest:
        series["ml"] = dp.ml_detection(events, settings.contamination)
    alerts = al.dedup_alerts(al.findings_to_alerts(_findings(events, settings)), settings.dedup_seconds)
    alerts = written(al.assign_alert_ids(alerts), "alerts")
    rp.write_reports(alerts, os.path.join(out_dir, "reports"), settings.min_severity, settings.report_formats)

    no_text = F.lit(None).cast("string")
    rows = [al.filter_by_severity(alerts, settings.min_severity).select(
        F.lit("rules").alias("detector"), "source", "timestamp", "source_ip",
        F.lit(None).cast("bigint").alias("event_count"), "alert_type", "severity",
        F.col("context")["description"].alias("description"),
    )]
    for detector, scored in series.items():
        rows.append(written(scored, detector).where("is_anomaly").select(
            F.lit(detector).alias("detector"), "source", "timestamp", "source_ip", "event_count",
            no_text.alias("alert_type"), no_text.alias("severity"), no_text.alias("description"),
        ))
    return reduce(DataFrame.unionByName, rows)
