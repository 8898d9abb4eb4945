"""Job entry points: each takes (spark, tables_dir, ...) and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
outputs take ``out_dir``; by default they write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), never to a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import alert_store as ast
from .operators import alerts as al
from .operators import baselines as bl
from .operators import features as fe
from .operators import forest as fo
from .operators import reports as rp
from .operators import sessions as ss
from .operators import rules, statistical as st, timeseries as ts
from .operators.heavy_hitters import approx_heavy_hitter_ips as _heavy_hitters
from .plans import custom as cu
from .plans.archive import ReportArchive
from .plans import detection as dp
from .plans import maintenance as mt
from .plans import investigate as iv
from .plans import nightly as ng
from .plans import run as rn
from .plans.detection import DETECTOR_COLUMNS
from .plans.settings import RunSettings, configured_run
from .session import materialize, work_dir
from .functions.text import is_content_raw
from .sources import catalog, files, grammars, lines as ln, store as sto
from .sources.tables import LogTables

DEFAULT_YEAR = 2026


def _out(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str) -> str:
    """Where a job writes; by default a folder of its own for each folder of input tables."""
    return out_dir or work_dir(spark, name, hashlib.sha256(tables_dir.encode()).hexdigest()[:16])


def _tables(spark: SparkSession, tables_dir: str) -> LogTables:
    return LogTables(spark, tables_dir)


def events(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Parsed events of the loaded sources; replayed copies are left for the operators to collapse."""
    t = _tables(spark, tables_dir)
    return catalog.parse_sources(t.line_tables(), t.log_sources, year)


def distinct_events(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The event table: one row per distinct matching line of a loaded source."""
    t = _tables(spark, tables_dir)
    return catalog.ingest_sources(t.line_tables(), t.log_sources, year)


def detector_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event columns the detectors read, parsed once and written to the checkpoint folder.

    Jobs that run several detectors over the same events read this narrow
    table instead of parsing the raw lines once per detector.
    """
    return materialize(events(spark, tables_dir).select(*DETECTOR_COLUMNS).distinct())


def _counts(spark, tables_dir, w=5):
    return ts.counts_by_ip(events(spark, tables_dir), w)


def _stored_counts(spark, tables_dir, w=5):
    """Bucket counts written once, for jobs that read them for their statistics and again to score them."""
    return materialize(_counts(spark, tables_dir, w))


def _events_of(spark, tables_dir, log_type: str) -> DataFrame:
    """Events of one format; the line tables of the others are not read."""
    return events(spark, tables_dir).where(F.col("log_type") == log_type)


def _run_alerts(spark, tables_dir) -> DataFrame:
    """Rule and statistical alerts of a run, de-duplicated and numbered."""
    return dp.run_alerts(detector_events(spark, tables_dir), include_statistical=True)


def _reported(spark, tables_dir, min_severity="WARNING") -> DataFrame:
    return al.filter_by_severity(_run_alerts(spark, tables_dir), min_severity)


# ---------------------------------------------------------------- ingest

def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.read_log_lines(_tables(spark, tables_dir).line_tables())


def drop_replayed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    path = _out(spark, tables_dir, out_dir, "lines_deduplicated")
    ln.drop_replayed_lines(_tables(spark, tables_dir).line_tables()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _one_format(spark, tables_dir, table, parse) -> DataFrame:
    lines = _tables(spark, tables_dir).lines(table)
    content = ln.with_clean_line(lines.where(is_content_raw(F.col("line"))))
    return parse(content).distinct()


def ingest_apache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_format(spark, tables_dir, "access_lines", grammars.parse_access)


def ingest_apache_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_format(spark, tables_dir, "access_lines", lambda d: grammars.parse_access(d, to_utc=True))


def ingest_ssh(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return _one_format(spark, tables_dir, "auth_lines", lambda d: grammars.parse_ssh(d, year))


def ingest_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_format(spark, tables_dir, "winevent_lines", grammars.parse_windows)


def ingest_windows_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_format(spark, tables_dir, "winevent_lines", lambda d: grammars.parse_windows(d, strict=True))


def ingest_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   year: int = DEFAULT_YEAR) -> DataFrame:
    """Events of every loaded source, written as the event table and read back."""
    path = _out(spark, tables_dir, out_dir, "events")
    distinct_events(spark, tables_dir, year).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_log_files(spark: SparkSession, settings_dir: str, root: str = "", out_dir: str | None = None,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """Events of the text log files under every configured path, written as the event table and read back.

    ``settings_dir`` holds log_sources; the lines come from the files alone.
    """
    path = _out(spark, settings_dir, out_dir, "file_events")
    files.ingest_log_files(_tables(spark, settings_dir).log_sources, root, year).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_log_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.source_status(_tables(spark, tables_dir).log_sources)


def quarantine_unparsed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    path = _out(spark, tables_dir, out_dir, "quarantine")
    catalog.quarantine_unparsed_lines(t.line_tables(), t.log_sources, DEFAULT_YEAR) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.parse_error_report(t.line_tables(), t.log_sources, DEFAULT_YEAR)


def store_events_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return sto.store_events_by_day(distinct_events(spark, tables_dir), _out(spark, tables_dir, out_dir, "events_by_day"))


def reprocess_date_range(spark: SparkSession, tables_dir: str, from_date: str = "2026-03-09",
                         to_date: str = "2026-03-15", out_dir: str | None = None) -> DataFrame:
    path = _out(spark, tables_dir, out_dir, "events_by_day")
    ev = distinct_events(spark, tables_dir)
    if not sto.path_exists(spark, path):
        ev = materialize(ev)
        sto.store_events_by_day(ev, path)
    return sto.reprocess_date_range(ev, path, from_date, to_date)


def ingest_resume_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             slice_days: int = 7, stop_after: int | None = 2) -> DataFrame:
    """Incremental ingest stopped after ``stop_after`` parts, then resumed to the end."""
    store = _out(spark, tables_dir, out_dir, "events_incremental")
    t = _tables(spark, tables_dir)
    if stop_after is not None:
        sto.ingest_incrementally(t.line_tables(), t.log_sources, store, slice_days, stop_after=stop_after)
    sto.ingest_incrementally(t.line_tables(), t.log_sources, store, slice_days)
    return sto.read_incremental_store(spark, store)


def apply_retention(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-30 00:00:00",
                    out_dir: str | None = None) -> DataFrame:
    return mt.apply_retention(_tables(spark, tables_dir), as_of, _out(spark, tables_dir, out_dir, "retained"))


# ---------------------------------------------------------------- counts and statistics

def counts_by_ip(spark: SparkSession, tables_dir: str, w: int = 5) -> DataFrame:
    return ts.counts_by_ip(events(spark, tables_dir), w)


def counts_by_action(spark: SparkSession, tables_dir: str, w: int = 5) -> DataFrame:
    return ts.counts_by_action(events(spark, tables_dir), w)


def count_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.count_statistics(_counts(spark, tables_dir))


def approx_count_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.approx_count_statistics(_counts(spark, tables_dir))


def zscore_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    return st.zscore_anomalies(_stored_counts(spark, tables_dir), threshold)


def iqr_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.iqr_anomalies(_stored_counts(spark, tables_dir))


def statistical_detection(spark: SparkSession, tables_dir: str, method: str = "zscore",
                          threshold: float = 3.0, w: int = 5) -> DataFrame:
    return dp.statistical_detection(events(spark, tables_dir), method, threshold, w)


def baseline_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of the bucket counts of every source and day, then tell baselines from the summaries."""
    store = _out(spark, tables_dir, out_dir, "baselines")
    bl.store_daily_summaries(_counts(spark, tables_dir), store)
    return bl.read_baselines(spark, store)


def zscore_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.zscore_threshold_sweep(_stored_counts(spark, tables_dir))


def rolling_zscore(spark: SparkSession, tables_dir: str, trailing_buckets: int = 12) -> DataFrame:
    return st.rolling_zscore(_counts(spark, tables_dir), trailing_buckets)


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.time_features(_counts(spark, tables_dir))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fe.standardize_features(fe.time_features(_stored_counts(spark, tables_dir)))


def detection_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.detection_matrix(detector_events(spark, tables_dir))


# ---------------------------------------------------------------- forest

def isolation_forest(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    return fo.isolation_forest(dp.ml_features(_counts(spark, tables_dir)), contamination)


def ml_detection(spark: SparkSession, tables_dir: str, contamination: float = 0.05) -> DataFrame:
    return dp.ml_detection(events(spark, tables_dir), contamination)


def fit_forest_model(spark: SparkSession, tables_dir: str, split: str = "2026-03-16 00:00:00",
                     out_dir: str | None = None) -> DataFrame:
    return mt.fit_forest_model(_stored_counts(spark, tables_dir), split, _out(spark, tables_dir, out_dir, "forest_model"))


def score_with_forest(spark: SparkSession, tables_dir: str, split: str = "2026-03-16 00:00:00",
                      out_dir: str | None = None) -> DataFrame:
    model = _out(spark, tables_dir, out_dir, "forest_model")
    counts = _stored_counts(spark, tables_dir)
    mt.fit_forest_model(counts, split, model)
    return mt.score_with_forest(counts, split, model)


# ---------------------------------------------------------------- rules

def brute_force(spark: SparkSession, tables_dir: str, threshold: int = 10, w: int = 5) -> DataFrame:
    return rules.brute_force(events(spark, tables_dir), threshold, w)


def port_scan(spark: SparkSession, tables_dir: str, threshold: int = 50, w: int = 60) -> DataFrame:
    return rules.port_scan(_events_of(spark, tables_dir, "ssh_auth"), threshold, w)


def approx_port_scan(spark: SparkSession, tables_dir: str, threshold: int = 50, w: int = 60) -> DataFrame:
    return rules.approx_port_scan(_events_of(spark, tables_dir, "ssh_auth"), threshold, w)


def rule_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.rule_findings(detector_events(spark, tables_dir))


def nightly_detection_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           hour: int = 6, stop_after: int | None = None) -> DataFrame:
    """Findings stored by one run every morning; called again, it does only the runs that are due since."""
    store = _out(spark, tables_dir, out_dir, "nightly")
    t = _tables(spark, tables_dir)
    ng.run_nightly(t.line_tables(), t.log_sources, store, hour, DEFAULT_YEAR, stop_after)
    return ng.stored_findings(spark, store, hour)


def http_error_spike(spark: SparkSession, tables_dir: str, threshold: int = 50, w: int = 5) -> DataFrame:
    return rules.http_error_spike(_events_of(spark, tables_dir, "apache_access"), threshold, w)


def unique_ip_surge(spark: SparkSession, tables_dir: str, threshold: int = 100, w: int = 60) -> DataFrame:
    return rules.unique_ip_surge(events(spark, tables_dir), threshold, w)


def approx_unique_ip_surge(spark: SparkSession, tables_dir: str, threshold: int = 100, w: int = 60) -> DataFrame:
    return rules.approx_unique_ip_surge(events(spark, tables_dir), threshold, w)


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _heavy_hitters(events(spark, tables_dir))


# ---------------------------------------------------------------- alerts

def findings_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.findings_to_alerts(rules.rule_findings(detector_events(spark, tables_dir))).drop("count_source_ip")


def anomalies_to_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.anomalies_to_alerts(dp.statistical_detection(events(spark, tables_dir)))


def _all_alerts(spark, tables_dir) -> DataFrame:
    ev = detector_events(spark, tables_dir)
    return al.findings_to_alerts(rules.rule_findings(ev)).unionByName(
        al.anomalies_to_alerts(dp.statistical_detection(ev))
    )


def dedup_alerts(spark: SparkSession, tables_dir: str, window_seconds: int = 300) -> DataFrame:
    return al.dedup_alerts(_all_alerts(spark, tables_dir), window_seconds)


def dedup_with_alert_history(spark: SparkSession, tables_dir: str, window_seconds: int = 300) -> DataFrame:
    history = _tables(spark, tables_dir).alert_history
    return ast.dedup_with_alert_history(_all_alerts(spark, tables_dir), history, window_seconds)


def assign_alert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_alerts(spark, tables_dir)


def filter_by_severity(spark: SparkSession, tables_dir: str, min_severity: str = "WARNING") -> DataFrame:
    return _reported(spark, tables_dir, min_severity)


def alert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_stats(_run_alerts(spark, tables_dir))


def alert_stats_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return al.alert_stats_by_type(_run_alerts(spark, tables_dir))


def statistical_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dp.statistical_alerts(events(spark, tables_dir))


def brute_force_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    plan = catalog.plan_sources(t.log_sources)
    ssh_only = catalog.SourcePlan(loaded={"ssh": plan.loaded.get("ssh", [])})
    ev = catalog.parse_sources(t.line_tables(), t.log_sources, DEFAULT_YEAR, plan=ssh_only)
    return dp.brute_force_alerts(ev)


# ---------------------------------------------------------------- reports

def export_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = rp.export_json(materialize(_reported(spark, tables_dir)))
    out.orderBy(rp.alert_seq(F.col("alert_id"))).select("json").write.mode("overwrite") \
        .text(_out(spark, tables_dir, out_dir, "alerts_json"))
    return out


def export_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    reported = materialize(_reported(spark, tables_dir))
    out = rp.export_csv(reported)
    (out.orderBy(rp.alert_seq(F.col("alert_id"))).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .csv(_out(spark, tables_dir, out_dir, "alerts_csv")))
    return out


def alert_digest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    reported = materialize(_reported(spark, tables_dir))
    rp.write_digest(reported, _out(spark, tables_dir, out_dir, "alerts_digest"))
    return rp.alert_digest(reported)


def chat_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alerts a chat message lists; the message itself is written as JSON, ready to send."""
    summary = materialize(rp.chat_summary(_reported(spark, tables_dir)))
    rp.chat_payload(summary).write.mode("overwrite").text(_out(spark, tables_dir, out_dir, "chat_message"))
    return summary


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  min_severity: str = "WARNING", formats=("text", "json", "csv")) -> DataFrame:
    return rp.write_reports(_run_alerts(spark, tables_dir), _out(spark, tables_dir, out_dir, "reports"),
                            min_severity, formats)


def archive_reports(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-01 00:00:00",
                    out_dir: str | None = None) -> DataFrame:
    """Archive a report of every earlier run's alerts, then delete those older than a year."""
    archive = ReportArchive(spark, _out(spark, tables_dir, out_dir, "report_archive"))
    archive.write(_tables(spark, tables_dir).alert_history)
    archive.expire(as_of)
    return archive.contents()


# ---------------------------------------------------------------- whole runs

def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rn.run_summary(t.line_tables(), t.log_sources, DEFAULT_YEAR)


def full_detection_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return rn.full_detection_run(t.line_tables(), t.log_sources, _out(spark, tables_dir, out_dir, "run"), DEFAULT_YEAR)


def configured_detection_run(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    settings: RunSettings = RunSettings(
        statistical_method="iqr", statistical_window=15, forest=False, brute_force_threshold=20,
        brute_force_window=10, port_scan=False, dedup_seconds=1800,
    ),
) -> DataFrame:
    """A detection run under the user's settings, by default a quiet one that leaves out forest and port scans."""
    settings.check()
    return configured_run(detector_events(spark, tables_dir), settings, _out(spark, tables_dir, out_dir, "configured_run"))


def custom_detection_run(spark: SparkSession, tables_dir: str, formats=(cu.ISO_SSH,), rules=(cu.password_spray,)) -> DataFrame:
    """Rule detection with further log formats and rules, by default ISO-stamped SSH lines and password spraying."""
    t = _tables(spark, tables_dir)
    return cu.custom_detection(t.line_tables(), t.log_sources, formats, rules, DEFAULT_YEAR)


# ---------------------------------------------------------------- investigation

def _account_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events with the account they name: the SSH user or the Windows account."""
    account = F.coalesce("account", "user").alias("account")
    return materialize(events(spark, tables_dir).select(*DETECTOR_COLUMNS, account).distinct())


def attacker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = _account_events(spark, tables_dir)
    return iv.attacker_report(ev, rules.rule_findings(ev), _tables(spark, tables_dir).alert_history)


def activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = detector_events(spark, tables_dir)
    return iv.activity_timeline(ev, dp.statistical_detection(ev), rules.rule_findings(ev))


def endpoint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.endpoint_report(_events_of(spark, tables_dir, "apache_access"))


def alert_evidence(spark: SparkSession, tables_dir: str, min_severity: str = "WARNING") -> DataFrame:
    ev = detector_events(spark, tables_dir)
    lines = [df.select("file_path", "line_no", "line") for df in _tables(spark, tables_dir).line_tables().values()]
    return iv.alert_evidence(al.filter_by_severity(dp.run_alerts(ev), min_severity), ev, reduce(DataFrame.unionByName, lines))


def attack_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.attack_sessions(_account_events(spark, tables_dir))


def logins_after_attacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.logins_after_attacks(_account_events(spark, tables_dir))


def login_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iv.login_audit(_account_events(spark, tables_dir))


def merge_alert_store(spark: SparkSession, tables_dir: str, run_id: int = 9_000_000_000_001,
                      written_at: str = "2026-03-30 06:00:00", out_dir: str | None = None) -> DataFrame:
    out = _out(spark, tables_dir, out_dir, "alert_store_merge")
    t = _tables(spark, tables_dir)
    run = rn.full_detection_run(t.line_tables(), t.log_sources, os.path.join(out, "run"), DEFAULT_YEAR)
    return mt.merge_alert_store(t.alert_history, run, os.path.join(out, "store"), run_id, written_at)


def upsert_bucket_counts(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-20 00:00:00",
                         out_dir: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return mt.upsert_bucket_counts(t.line_tables(), t.log_sources, cutoff, _out(spark, tables_dir, out_dir, "bucket_counts"))
