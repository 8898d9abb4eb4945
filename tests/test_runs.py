"""Detectors side by side, numbered statistical alerts, approximate forms and the run summary."""

import datetime as dt

import pytest

from logwarden.operators import rules, statistical as st, timeseries as ts
from logwarden.plans import detection as dp
from logwarden.plans import run

from .helpers import T0, at, events, line_rows, sources


def _counts(spark, values):
    rows = [("s", T0 + dt.timedelta(minutes=5 * i), "ip", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, timestamp timestamp_ntz, source_ip string, event_count bigint")


def _logins(spark, per_bucket):
    """Failed logins from one address, so many in each five-minute bucket."""
    return events(spark, [
        {"source": "s", "file_path": "f", "line_no": 1000 * b + i, "timestamp": at(300 * b + i), "source_ip": "a",
         "action": "failed_login", "port": 1000 + i}
        for b, n in enumerate(per_bucket) for i in range(n)
    ])


def test_rolling_zscore_reads_earlier_buckets_only(spark):
    rows = st.rolling_zscore(_counts(spark, [4, 6, 5, 20, 5])).orderBy("timestamp").collect()
    assert [r.z_score for r in rows[:3]] == [None, None, None]
    assert (rows[3].rolling_mean, rows[3].rolling_std, rows[3].z_score) == (5.0, 1.0, 15.0)
    assert [r.is_anomaly for r in rows] == [False, False, False, True, False]


def test_detection_matrix_flags(spark):
    rows = dp.detection_matrix(_logins(spark, [5] * 8 + [50])).orderBy("timestamp").collect()
    assert [r.event_count for r in rows] == [5] * 8 + [50]
    assert not any(r.z_flag for r in rows)  # 2.67 deviations
    assert [r.iqr_flag for r in rows] == [r.brute_force_flag for r in rows] == [False] * 8 + [True]


def test_statistical_alerts_are_warnings_without_address(spark):
    rows = dp.statistical_alerts(_logins(spark, [1] * 12 + [30])).collect()
    assert [(r.severity, r.timestamp, r.source_ip) for r in rows] == [("WARNING", at(3600), None)]


def test_approximate_statistics(spark):
    s = ts.approx_count_statistics(_counts(spark, [1, 2, 3, 10])).first()
    assert (s.n, s.mean, s.min, s.max) == (4, 4.0, 1.0, 10.0)
    assert (s.q25, s.median, s.q75, s.iqr) == (1.0, 2.0, 3.0, 2.0)


def test_approximate_surge_of_addresses(spark):
    rows = [{"source": name, "file_path": name, "line_no": i, "timestamp": at(i), "source_ip": f"10.0.0.{i}"}
            for name, n in (("busy", 200), ("quiet", 60)) for i in range(n)]
    (hit,) = rules.approx_unique_ip_surge(events(spark, rows)).collect()
    assert hit.source == "busy" and hit.events == 200
    assert hit.unique_ips == pytest.approx(200, rel=0.05)


def test_run_summary_counts_every_loaded_source(spark):
    # Log lines made up for the test.
    failed = [f"Dec  5 14:00:{i:02d} web1 sshd[7]: Failed password for root from 203.0.113.9 port {4000 + i} ssh2"
              for i in range(12)]
    auth = line_rows(spark, [*failed, "not a log line", "# a comment", ""], source="logins")
    auth = auth.union(auth.limit(3))  # replayed copies
    none = line_rows(spark, [])
    tables = {"access_lines": none, "auth_lines": auth, "winevent_lines": none}
    configured = sources(spark, [("logins", "ssh", "/logs", True), ("empty", "apache", "/web", True), ("off", "ssh", "/off", False)])
    got = {r.source: tuple(r)[1:] for r in run.run_summary(tables, configured).collect()}
    assert got == {"logins": (12, 1, 0, 0, 1), "empty": (0, 0, 0, 0, 0)}
