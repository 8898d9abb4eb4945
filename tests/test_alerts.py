"""De-duplication, numbering, severity filter and statistics of alerts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logwarden.operators import alerts as al
from logwarden.operators.alert_store import dedup_with_alert_history

from .helpers import T0, at

SCHEMA = (
    "source string, alert_type string, severity string, rule_severity string, timestamp timestamp_ntz, "
    "source_ip string, details map<string,string>, context map<string,string>, count_source_ip string"
)


def _alerts(spark, rows):
    """rows: (source, alert_type, seconds, source_ip, count_source_ip, severity)."""
    full = [
        (src, typ, sev, None, at(sec), ip, {"k": "v"}, {}, cip)
        for src, typ, sec, ip, cip, sev in rows
    ]
    return spark.createDataFrame(full, SCHEMA)


def _kept_seconds(df):
    return sorted(int((r.timestamp - T0).total_seconds()) for r in df.collect())


def test_dedup_keeps_relative_to_kept_alerts(spark):
    rows = [("s", "port_scan", t, "a", "a", "CRITICAL") for t in (0, 200, 400, 600, 700)]
    assert _kept_seconds(al.dedup_alerts(_alerts(spark, rows), 300)) == [0, 400, 700]
    rows = [("s", "port_scan", t, "a", "a", "CRITICAL") for t in (0, 299, 300)]
    assert _kept_seconds(al.dedup_alerts(_alerts(spark, rows), 300)) == [0, 300]


def test_dedup_null_address_is_one_key_and_first_wins(spark):
    rows = [("s2", "statistical_anomaly", 0, None, "x", "WARNING"),
            ("s1", "statistical_anomaly", 0, None, "y", "WARNING"),
            ("s1", "statistical_anomaly", 0, "b", "b", "WARNING")]
    out = al.dedup_alerts(_alerts(spark, rows), 300).collect()
    assert sorted((r.source, r.source_ip or "") for r in out) == [("s1", ""), ("s1", "b")]


def _fold(rows, window):
    """Plain sequential fold: walk each key in order, compare with the last kept alert."""
    last, kept = {}, []
    for r in sorted(rows, key=lambda r: (r[2], r[0], r[3] is not None, r[3] or "", r[4] or "")):
        key = (r[1], r[3])
        if key not in last or r[2] - last[key] >= window:
            last[key] = r[2]
            kept.append(r)
    return kept


def test_dedup_equals_sequential_fold_on_random_input(spark):
    rng = random.Random(7)
    rows = set()
    for _ in range(400):
        ip = rng.choice(["a", "b", None])
        rows.add((rng.choice(["s1", "s2"]), rng.choice(["port_scan", "brute_force_login"]),
                  rng.randrange(0, 20_000, 20), ip, ip if ip else rng.choice(["p", "q", "r"]), "CRITICAL"))
    rows = list(rows)
    expected = _fold(rows, 300)
    got = al.dedup_alerts(_alerts(spark, rows).repartition(7), 300).collect()
    got = [(r.source, r.alert_type, int((r.timestamp - T0).total_seconds()), r.source_ip, r.count_source_ip, r.severity)
           for r in got]

    def key(r):
        return tuple("" if v is None else v for v in r)

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_dedup_against_history(spark):
    rows = [("s", "port_scan", t, "a", "a", "CRITICAL") for t in (0, 200, 400, 900)]
    history = spark.createDataFrame(
        [("port_scan", "a", at(-100)), ("port_scan", "a", at(800))], "alert_type string, source_ip string, ts timestamp_ntz"
    )
    # -100 drops 0 and 100..; 200 is kept (300 after -100); 400 dropped; 800 (stored, later than 400) drops 900.
    assert _kept_seconds(dedup_with_alert_history(_alerts(spark, rows), history, 300)) == [200]


def test_assign_ids_dense_in_order(spark):
    rows = [("s2", "brute_force_login", 0, "a", "a", "CRITICAL"),
            ("s1", "statistical_anomaly", 0, None, "z", "WARNING"),
            ("s1", "port_scan", 600, "b", "b", "CRITICAL"),
            ("s1", "port_scan", 0, "c", "c", "CRITICAL"),
            ("s1", "brute_force_login", 900, None, None, "CRITICAL")]
    out = al.assign_alert_ids(_alerts(spark, rows)).orderBy("alert_id").collect()
    assert [r.alert_id for r in out] == [f"ALERT_{i:06d}" for i in range(1, 6)]
    assert [(r.source, r.alert_type, r.source_ip) for r in out] == [
        ("s1", "brute_force_login", None), ("s1", "port_scan", "c"), ("s1", "port_scan", "b"),
        ("s1", "statistical_anomaly", None), ("s2", "brute_force_login", "a")]


def test_filter_and_stats(spark):
    rows = [("s", "port_scan", 0, "a", "a", "INFO"), ("s", "port_scan", 600, "a", "a", "WARNING"),
            ("s", "brute_force_login", 0, "a", "a", "CRITICAL")]
    a = _alerts(spark, rows)
    assert al.filter_by_severity(a, "WARNING").count() == 2
    stats = {r.severity: r.alert_count for r in al.alert_stats(a).collect()}
    assert stats == {"INFO": 1, "WARNING": 1, "CRITICAL": 1, None: 3}
    by_type = {r.alert_type: r.alert_count for r in al.alert_stats_by_type(a).collect()}
    assert by_type == {"port_scan": 2, "brute_force_login": 1, None: 3}


def test_findings_to_alerts_maps_severity_and_details(spark):
    f = spark.createDataFrame(
        [("s", 1, "brute_force_login", "HIGH", at(0), "a", 11, 10, None, None, "d1"),
         ("s", 2, "port_scan", "HIGH", at(0), "a", None, None, 51, 60, "d2"),
         ("s", 1, "brute_force_login", "ODD", at(0), "b", 11, 10, None, None, "d3")],
        "source string, rule_order int, alert_type string, severity string, timestamp timestamp_ntz, "
        "source_ip string, event_count bigint, threshold bigint, unique_ports bigint, total_connections bigint, "
        "description string")
    out = {(r.alert_type, r.source_ip): r for r in al.findings_to_alerts(f).collect()}
    bf = out[("brute_force_login", "a")]
    assert (bf.severity, bf.rule_severity) == ("CRITICAL", "HIGH")
    assert bf.details == {"source_ip": "a", "event_count": "11", "threshold": "10"}
    assert bf.context == {"description": "d1"}
    assert out[("port_scan", "a")].details == {"source_ip": "a", "unique_ports": "51", "total_connections": "60"}
    assert out[("brute_force_login", "b")].severity == "INFO"
