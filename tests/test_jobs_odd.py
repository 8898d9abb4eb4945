"""Whole jobs on the small tables with nulls, repeated rows and repeated keys; laws between jobs."""

import os

import pytest
from pyspark.sql import functions as F

from logwarden import jobs


@pytest.fixture(scope="module")
def odd(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_dir, "sf0.001")
    return path


def test_parse_report_law(spark, odd):
    for r in jobs.parse_error_report(spark, odd).collect():
        assert r.lines == r.skipped + r.unparsed + r.events
        assert r.no_time <= r.events


def test_quarantine_plus_events_equal_content_lines(spark, odd):
    ev = jobs.distinct_events(spark, odd).groupBy("source").count()
    q = jobs.quarantine_unparsed_lines(spark, odd).groupBy("source").count()
    report = {r.source: r for r in jobs.parse_error_report(spark, odd).collect()}
    evs = {r.source: r["count"] for r in ev.collect()}
    qs = {r.source: r["count"] for r in q.collect()}
    for s, r in report.items():
        assert evs.get(s, 0) == r.events and qs.get(s, 0) == r.unparsed


def test_events_are_unique_per_line(spark, odd):
    ev = jobs.ingest_sources(spark, odd)
    assert ev.count() == ev.select("file_path", "line_no").distinct().count()


def test_counts_sum_to_timed_events(spark, odd):
    ev = jobs.distinct_events(spark, odd).where("timestamp is not null and source_ip is not null")
    total = jobs.counts_by_ip(spark, odd).agg(F.sum("event_count")).first()[0]
    assert total == ev.count()


def test_resume_after_stop_equals_ingest(spark, odd, out_dir):
    resumed = jobs.ingest_resume_after_stop(spark, odd, out_dir=out_dir, slice_days=3, stop_after=1)
    ingested = jobs.distinct_events(spark, odd)
    assert resumed.count() == ingested.count()
    assert resumed.exceptAll(ingested).count() == 0


def test_store_and_reprocess(spark, odd, out_dir):
    stored = jobs.store_events_by_day(spark, odd, out_dir=out_dir)
    before = stored.where("event_date < '2026-03-09' or event_date is null").count()
    in_range = stored.where("event_date between '2026-03-09' and '2026-03-15'").count()
    again = jobs.reprocess_date_range(spark, odd, "2026-03-09", "2026-03-15", out_dir=out_dir)
    assert again.count() == in_range
    from logwarden.sources.store import read_event_store
    after = read_event_store(spark, out_dir).where("event_date < '2026-03-09' or event_date is null").count()
    assert after == before


def test_upsert_matches_full_recount(spark, odd, out_dir):
    up = jobs.upsert_bucket_counts(spark, odd, out_dir=out_dir).drop("changed")
    full = jobs.counts_by_ip(spark, odd)
    assert up.exceptAll(full).count() == 0 and full.exceptAll(up).count() == 0


def test_merge_alert_store_is_idempotent(spark, odd, out_dir):
    first = jobs.merge_alert_store(spark, odd, out_dir=out_dir).count()
    second = jobs.merge_alert_store(spark, odd, out_dir=out_dir).count()
    history = jobs._tables(spark, odd).alert_history.distinct().count()
    assert first == second >= history


def test_full_run_alerts_all_critical_and_spaced(spark, odd, out_dir):
    alerts = jobs.full_detection_run(spark, odd, out_dir=out_dir).collect()
    assert all(a.severity == "CRITICAL" for a in alerts)
    ids = sorted(int(a.alert_id[6:]) for a in alerts)
    assert len(ids) == len(set(ids))
    by_key = {}
    for a in sorted(alerts, key=lambda a: a.timestamp):
        k = (a.alert_type, a.source_ip)
        if k in by_key:
            assert (a.timestamp - by_key[k]).total_seconds() >= 300
        by_key[k] = a.timestamp


def test_approximate_jobs_within_bounds(spark, odd):
    exact = {(r.source, r.timestamp, r.source_ip): r.unique_ports for r in jobs.port_scan(spark, odd, threshold=5).collect()}
    approx = {(r.source, r.timestamp, r.source_ip): r.unique_ports for r in jobs.approx_port_scan(spark, odd, threshold=5).collect()}
    for k, v in exact.items():
        if v > 5 * 1.05:
            assert k in approx and abs(approx[k] - v) <= 0.05 * v
    hh = jobs.approx_heavy_hitter_ips(spark, odd).collect()
    ev = jobs.distinct_events(spark, odd).where("source_ip is not null")
    n = {r.source: r["count"] for r in ev.groupBy("source").count().collect()}
    counts = {(r.source, r.source_ip): r["count"] for r in ev.groupBy("source", "source_ip").count().collect()}
    reported = {(r.source, r.source_ip): r.est_count for r in hh}
    for (s, ip), c in counts.items():
        if c >= 0.01 * n[s]:
            assert (s, ip) in reported
        if (s, ip) in reported:
            assert abs(reported[(s, ip)] - c) <= 0.001 * n[s] + 1e-9
            assert c >= 0.009 * n[s]
