"""The whole detection run and its per-source summary."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import alerts as al
from ..operators import reports as rp
from ..operators import rules
from ..operators.timeseries import counts_by_ip, distinct_lines
from ..sources import catalog
from ..sources.lines import LINE_KEY
from ..session import materialize
from . import detection as dp
from .detection import DETECTOR_COLUMNS

log = logging.getLogger("logwarden")


def _per_source_counts(df: DataFrame, name: str, flag: str | None = None) -> DataFrame:
    agg = F.count(F.lit(1)) if flag is None else F.count_if(F.col(flag))
    return df.groupBy("source").agg(agg.alias(name))


def summarise(
    plan: catalog.SourcePlan,
    events: DataFrame,
    unparsed: DataFrame,
    statistical: DataFrame,
    ml: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """One row per loaded source with events, unparsed lines, anomalies and rule hits (zeros when absent)."""
    spark = events.sparkSession
    names = spark.createDataFrame([(s,) for s, _ in plan.loaded_sources], "source string")
    parts = [
        _per_source_counts(distinct_lines(events, "source"), "events"),
        _per_source_counts(unparsed, "unparsed"),
        _per_source_counts(statistical, "statistical_anomalies", "is_anomaly"),
        _per_source_counts(ml, "ml_anomalies", "is_anomaly"),
        _per_source_counts(findings, "rule_hits"),
    ]
    out = names
    for p in parts:
        # Each part has one row per source.
        out = out.join(F.broadcast(p), "source", "left")
    metrics = ["events", "unparsed", "statistical_anomalies", "ml_anomalies", "rule_hits"]
    return out.select("source", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def run_summary(line_tables: dict[str, DataFrame], log_sources: DataFrame, year: int = 2026) -> DataFrame:
    plan = catalog.plan_sources(log_sources)
    events = materialize(
        catalog.parse_sources(line_tables, log_sources, year, plan).select(*DETECTOR_COLUMNS).distinct()
    )
    counts = materialize(counts_by_ip(events, dp.ML_WINDOW_MINUTES))
    unparsed = catalog.classified_lines(line_tables, plan, year).where(F.col("kind") == "unparsed")
    return summarise(
        plan, events, unparsed, dp.statistical_detection(events, counts=counts), dp.ml_detection(events, counts=counts),
        rules.rule_findings(events),
    )


def full_detection_run(
    line_tables: dict[str, DataFrame], log_sources: DataFrame, out_dir: str, year: int = 2026,
    min_severity: str = "WARNING", window_seconds: int = 300,
) -> DataFrame:
    """Ingest, detect (statistical, forest, rules), alert, de-duplicate, number and report.

    Only rule findings become alerts; statistical and forest results are
    written beside them. Every output is overwritten, so a rerun replaces,
    never duplicates. Returns the reported alerts.
    """
    spark = log_sources.sparkSession
    plan = catalog.plan_sources(log_sources)
    for name in plan.errors:
        log.error("source %s failed: unknown log type", name)

    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    catalog.ingest_sources(line_tables, log_sources, year, plan).write.mode("overwrite").parquet(path("events"))
    # The stored events hold each line once, so the detectors need not collapse copies again.
    events = spark.read.parquet(path("events")).drop(*LINE_KEY)

    counts = materialize(counts_by_ip(events, dp.ML_WINDOW_MINUTES))
    dp.statistical_detection(events, counts=counts).write.mode("overwrite").parquet(path("statistical"))
    dp.ml_detection(events, counts=counts).write.mode("overwrite").parquet(path("forest"))
    rules.rule_findings(events).write.mode("overwrite").parquet(path("findings"))
    findings = spark.read.parquet(path("findings"))

    alerts = al.assign_alert_ids(al.dedup_alerts(al.findings_to_alerts(findings), window_seconds))
    alerts.write.mode("overwrite").parquet(path("alerts"))
    alerts = spark.read.parquet(path("alerts"))
    rp.write_reports(alerts, path("reports"), min_severity)

    unparsed = catalog.classified_lines(line_tables, plan, year).where(F.col("kind") == "unparsed")
    summarise(
        plan, events, unparsed, spark.read.parquet(path("statistical")), spark.read.parquet(path("forest")),
        findings,
    ).write.mode("overwrite").parquet(path("summary"))
    return al.filter_by_severity(alerts, min_severity).drop("count_source_ip")
