"""Counts, statistics, statistical detectors and threshold rules on hand-made events."""

import datetime as dt

import pytest

from logwarden.operators import rules, statistical as st, timeseries as ts
from logwarden.operators.features import standardize_features, time_features

from .helpers import T0, at, events


def _counts(spark, values, start=T0, step_minutes=5, source="s"):
    rows = [(source, start + dt.timedelta(minutes=step_minutes * i), "ip", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source string, timestamp timestamp_ntz, source_ip string, event_count bigint")


def test_bucket_boundaries_and_nulls(spark):
    ev = events(spark, [
        {"source": "s", "file_path": "f", "line_no": 1, "timestamp": at(4 * 60 + 59), "source_ip": "a"},
        {"source": "s", "file_path": "f", "line_no": 2, "timestamp": at(5 * 60), "source_ip": "a"},
        {"source": "s", "file_path": "f", "line_no": 3, "timestamp": at(10), "source_ip": None},
        {"source": "s", "file_path": "f", "line_no": 4, "timestamp": None, "source_ip": "a"},
        {"source": "s", "file_path": "f", "line_no": 2, "timestamp": at(5 * 60), "source_ip": "a"},  # copy
    ])
    got = sorted((r.timestamp, r.event_count) for r in ts.counts_by_ip(ev, 5).collect())
    assert got == [(T0, 1), (at(300), 1)]


def test_counts_before_1970_floor_correctly(spark):
    ev = events(spark, [{"source": "s", "file_path": "f", "line_no": 1,
                         "timestamp": dt.datetime(1960, 3, 2, 10, 7, 31), "source_ip": "a"}])
    assert ts.counts_by_ip(ev, 5).first().timestamp == dt.datetime(1960, 3, 2, 10, 5)


def test_quartiles_interpolate(spark):
    s = ts.count_statistics(_counts(spark, [1, 2, 3, 10])).first()
    assert (s.q25, s.median, s.q75, s.iqr) == (1.75, 2.5, 4.75, 3.0)
    assert s.n == 4 and s.min == 1 and s.max == 10


def test_zscore_spike_of_nine(spark):
    scored = st.zscore_anomalies(_counts(spark, [5] * 8 + [50]), threshold=2.0).collect()
    spike = [r for r in scored if r.event_count == 50][0]
    assert spike.z_score == pytest.approx(2.6667, abs=1e-4)
    assert spike.is_anomaly and sum(r.is_anomaly for r in scored) == 1
    at3 = st.zscore_anomalies(_counts(spark, [5] * 8 + [50]), threshold=3.0).collect()
    assert not any(r.is_anomaly for r in at3)


def test_zscore_constant_and_single_row(spark):
    const = st.zscore_anomalies(_counts(spark, [4, 4, 4])).collect()
    assert all(r.z_score == 0.0 and not r.is_anomaly for r in const)
    single = st.zscore_anomalies(_counts(spark, [7])).collect()
    assert single[0].z_score is None and single[0].is_anomaly is False


def test_iqr_spike(spark):
    rows = st.iqr_anomalies(_counts(spark, [5] * 8 + [50])).collect()
    assert all((r.lower_bound, r.upper_bound) == (5.0, 5.0) for r in rows)
    assert [r.event_count for r in rows if r.is_anomaly] == [50]


def test_unknown_method_is_an_error(spark):
    with pytest.raises(ValueError):
        st.score_counts(_counts(spark, [1, 2]), method="mad")


def test_sweep_never_rises(spark):
    out = st.zscore_threshold_sweep(_counts(spark, [1] * 30 + [9, 12, 20])).orderBy("threshold").collect()
    flagged = [r.flagged for r in out]
    assert flagged == sorted(flagged, reverse=True) and out[0].buckets == 33


def test_time_features_monday_zero(spark):
    f = time_features(_counts(spark, [1], start=dt.datetime(2026, 3, 2, 13, 5))).first()
    assert (f.hour_of_day, f.day_of_week) == (13, 0)
    f = time_features(_counts(spark, [1])).first()  # a Friday
    assert f.day_of_week == 4


def test_standardize_mean_zero_unit_deviation(spark):
    z = standardize_features(time_features(_counts(spark, [1, 2, 3, 4, 10], step_minutes=65))).toPandas()
    assert z["z_event_count"].mean() == pytest.approx(0.0, abs=1e-9)
    assert z["z_event_count"].std(ddof=0) == pytest.approx(1.0)
    assert (z["z_weekday"] == 0).all()  # one weekday only: constant feature


def _failed(spark, n, start_s=0, ip="198.51.100.1", step=1):
    return [{"source": "s", "file_path": f"f{ip}", "line_no": start_s + i, "timestamp": at(start_s + i * step),
             "source_ip": ip, "action": "failed_login", "port": 1000 + i} for i in range(n)]


def test_brute_force_thresholds(spark):
    rows = _failed(spark, 10, ip="a") + _failed(spark, 11, ip="b") + _failed(spark, 20, ip="c") + _failed(spark, 21, ip="d")
    got = {r.source_ip: r.severity for r in rules.brute_force(events(spark, rows)).collect()}
    assert got == {"b": "HIGH", "c": "HIGH", "d": "CRITICAL"}
    desc = rules.brute_force(events(spark, rows)).where("source_ip = 'd'").first().description
    assert desc == "Detected 21 failed logins from d in 5 min"


def test_brute_force_split_across_boundary(spark):
    rows = _failed(spark, 6, start_s=240, ip="a", step=10) + _failed(spark, 6, start_s=300, ip="a", step=10)
    assert rules.brute_force(events(spark, rows), threshold=10).count() == 0


def test_port_scan_threshold(spark):
    rows = _failed(spark, 50, ip="a", step=30) + _failed(spark, 51, ip="b", step=30)
    got = rules.port_scan(events(spark, rows)).collect()
    assert [(r.source_ip, r.unique_ports, r.severity) for r in got] == [("b", 51, "HIGH")]


def test_rule_findings_union_and_disable(spark):
    rows = _failed(spark, 60, ip="a", step=5)
    ev = events(spark, rows)
    both = rules.rule_findings(ev).collect()
    assert sorted({r.rule_order for r in both}) == [1, 2]
    only_bf = rules.rule_findings(ev, port_scan_enabled=False).collect()
    assert {r.rule_order for r in only_bf} == {1}
