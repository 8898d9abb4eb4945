"""Jobs work out their events once, however often they read them; all rows are made up for the test."""

import datetime as dt

from logwarden import jobs
from logwarden.operators import heavy_hitters, rules
from logwarden.operators.timeseries import counts_by_ip
from logwarden.plans import detection
from logwarden.schemas import EVENT_FIELDS, LINE_SCHEMA
from logwarden.sources import catalog, store
from logwarden.streaming import runs

from .helpers import T0, at, counted, events, line_rows, sources


def _events(spark, addresses):
    return events(spark, [
        {"source": "web", "file_path": "/f", "line_no": i, "timestamp": at(60 * i), "source_ip": ip}
        for i, ip in enumerate(addresses)
    ])


def test_heavy_hitters_read_events_once_and_keep_their_bound(spark, monkeypatch):
    monkeypatch.setattr(heavy_hitters, "GATHERED", 50)
    addresses = ["10.0.0.1"] * 300 + ["10.0.0.2"] * 100 + [f"10.1.{i // 200}.{i % 200}" for i in range(600)] + [None] * 40
    ev, rows = counted(_events(spark, addresses), "source_ip")
    found = {r.source_ip: r for r in heavy_hitters.approx_heavy_hitter_ips(ev, 0.05, 0.01).collect()}
    assert rows.value == len(addresses)
    assert set(found) == {"10.0.0.1", "10.0.0.2"}
    assert 290 <= found["10.0.0.1"].est_count <= 300 and 90 <= found["10.0.0.2"].est_count <= 100
    assert found["10.0.0.1"].share == found["10.0.0.1"].est_count / 1000


def test_a_line_is_matched_twice_at_most(spark):
    for parser in catalog.KNOWN_PARSERS:
        parsed = catalog.parse_lines(line_rows(spark, ["x"]), parser)
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count(catalog.grammars.GRAMMARS[parser]) <= 2


def test_one_match_tests_and_cuts_a_line(spark):
    for parser in catalog.KNOWN_PARSERS:
        events_with_address = catalog.parse_lines(line_rows(spark, ["x"]), parser).where("source_ip > '1'")
        plan = events_with_address._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(catalog.grammars.GRAMMARS[parser]) == 1


def test_detectors_take_events_whose_copies_are_gone(spark):
    rows = [{"source": "s", "file_path": "/f", "line_no": i, "timestamp": at(i), "source_ip": "10.0.0.1",
             "action": "failed_login", "port": 4000 + i} for i in range(60)]
    copied = events(spark, rows + rows[:20])
    single = copied.distinct().drop("file_path", "line_no")
    for detect in (counts_by_ip, rules.rule_findings):
        found = detect(single).collect()
        assert found and sorted(map(str, found)) == sorted(map(str, detect(copied).collect()))


def test_forest_scoring_counts_the_history_once(spark, tmp_path, monkeypatch):
    sources(spark, [("web", "apache", "/logs", True)]).write.parquet(str(tmp_path / "log_sources.parquet"))
    history = [("web", T0 + dt.timedelta(minutes=5 * i), f"10.0.0.{i}", i % 7 + 1) for i in range(40)]
    counts, rows = counted(
        spark.createDataFrame(history, "source string, timestamp timestamp_ntz, source_ip string, event_count bigint"),
        "event_count")
    monkeypatch.setattr(runs, "_batch_counts", lambda spark, tables_dir: counts)
    runs.forest_scoring(spark, str(tmp_path / "landing"), str(tmp_path), str(tmp_path / "out"))
    assert rows.value == len(history)


def test_first_rebuild_of_days_parses_lines_once(spark, out_dir, monkeypatch):
    ev, rows = counted(_events(spark, ["10.0.0.1"] * 30), "source_ip")
    monkeypatch.setattr(jobs, "distinct_events", lambda spark, tables_dir: ev)
    rebuilt = jobs.reprocess_date_range(spark, "", "2025-12-05", "2025-12-05", out_dir=f"{out_dir}/store")
    assert rebuilt.count() == 30
    assert rows.value == 30


def test_incremental_ingest_looks_only_at_lines_of_the_days_it_adds(spark, out_dir):
    text = '10.0.0.1 - - [05/Dec/2025:14:00:00 +0000] "GET / HTTP/1.1" 200 1'
    lines = spark.createDataFrame(
        [(i // 10, "web", "h", "/f", i, T0 + dt.timedelta(days=i // 10), text) for i in range(50)], LINE_SCHEMA)
    lines, rows = counted(lines, "line")
    log_sources = sources(spark, [("web", "apache", "/logs", True)])
    assert store.ingest_incrementally({"access_lines": lines}, log_sources, out_dir, slice_days=1) == 5
    assert store.read_incremental_store(spark, out_dir).count() == 50
    # The text is used by the filters and again by the parse.
    assert rows.value <= 3 * 50


def test_statistical_detection_takes_counts_that_are_stored(spark):
    plain = _events(spark, ["10.0.0.1"] * 20 + ["10.0.0.2"] * 5)
    ev, rows = counted(plain, "source_ip")
    scored = detection.statistical_detection(ev, counts=counts_by_ip(plain)).collect()
    assert rows.value == 0
    assert sorted(map(str, scored)) == sorted(map(str, detection.statistical_detection(plain).collect()))
