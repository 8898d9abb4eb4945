"""Streaming bucket jobs and growing event tables, on log lines made up for the test."""

import datetime as dt
import os

import pytest

from logwarden.operators.timeseries import counts_by_ip
from logwarden.schemas import LINE_SCHEMA
from logwarden.sources import catalog, store
from logwarden.streaming import runs

from .helpers import sources

START = dt.datetime(2026, 3, 2)
TABLES = {"ssh": "auth_lines", "windows": "winevent_lines"}


def _line(kind, number, arrived, ahead=dt.timedelta(0)):
    """A failed login, written a minute before it arrives by a host whose clock is ``ahead``."""
    time = arrived - dt.timedelta(minutes=1) + ahead
    if kind == "ssh":
        text = f"{time:%b} {time.day:2d} {time:%H:%M:%S} h sshd[1]: Failed password for root from 192.0.2.7 port {number + 1} ssh2"
    else:
        text = f'{time:%Y-%m-%d %H:%M:%S},4625,"An account failed to log on.",192.0.2.8,bob'
    return (number // 10, kind, "h", f"/logs/{kind}", number, arrived, text)


def _lines(kind, minutes):
    return [_line(kind, i, START + dt.timedelta(minutes=minutes * i)) for i in range(96)]


@pytest.fixture
def tables_dir(spark, tmp_path):
    rows = [("ssh", "ssh", "/logs", True), ("windows", "windows", "/logs", True)]
    sources(spark, rows).write.parquet(str(tmp_path / "log_sources.parquet"))
    return str(tmp_path)


def _table(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _batch_counts(spark, lines, tables_dir, w=5):
    tables = {TABLES[k]: _table(spark, rows) for k, rows in lines.items()}
    log_sources = spark.read.parquet(f"{tables_dir}/log_sources.parquet")
    return sorted(counts_by_ip(catalog.parse_sources(tables, log_sources), w).collect())


def test_buckets_survive_a_fast_clock_uneven_files_and_a_restart(spark, tables_dir):
    lines = {"ssh": _lines("ssh", 15), "windows": _lines("windows", 15)}
    lines["ssh"][5] = _line("ssh", 5, lines["ssh"][5][5], ahead=dt.timedelta(hours=24))
    landing, out = os.path.join(tables_dir, "landing"), os.path.join(tables_dir, "out")
    # The second half repeats a line of the first.
    for half in (slice(0, 50), slice(49, 96)):
        for kind, files in (("ssh", 1), ("windows", 5)):
            _table(spark, lines[kind][half]).repartition(files).write.mode("append").parquet(
                os.path.join(landing, TABLES[kind]))
        counted = runs.counts(spark, landing, tables_dir, out)
    assert sorted(counted.collect()) == _batch_counts(spark, lines, tables_dir)
    assert runs.late_counts(spark, out).count() == 0
    assert sorted(runs.counts(spark, landing, tables_dir, out).collect()) == sorted(counted.collect())


def test_late_events_are_left_out_and_counted(spark, tables_dir):
    rows = _lines("ssh", 15)
    late = _line("ssh", 200, START + dt.timedelta(hours=23), ahead=dt.timedelta(hours=-5))
    landing, out = os.path.join(tables_dir, "landing"), os.path.join(tables_dir, "out")
    _table(spark, [*rows, late]).write.parquet(os.path.join(landing, "auth_lines"))
    counted = runs.counts(spark, landing, tables_dir, out)
    assert sorted(counted.collect()) == _batch_counts(spark, {"ssh": rows, "windows": []}, tables_dir)
    assert [tuple(r) for r in runs.late_counts(spark, out).collect()] == [("ssh", 1)]


def test_files_that_land_in_any_order_give_the_batch_result(spark, tables_dir):
    rows = _lines("ssh", 5)
    landing, out = os.path.join(tables_dir, "landing"), os.path.join(tables_dir, "out")
    # Each line arrived on time, but the files with the middle and the first lines land after the newest ones.
    # Every fourth line of the first hours comes with the newest file, so known buckets grow twice.
    early, middle, newest = rows[:40], rows[40:70], rows[70:] + rows[:40:4]
    for landed in (newest, middle, early):
        _table(spark, landed).write.mode("append").parquet(os.path.join(landing, "auth_lines"))
        counted = runs.counts(spark, landing, tables_dir, out, w=60)
    counted = sorted(counted.collect())
    assert counted == _batch_counts(spark, {"ssh": rows, "windows": []}, tables_dir, w=60)
    assert sum(r.event_count for r in counted) == 96
    assert runs.late_counts(spark, out, w=60).count() == 0


def test_incremental_ingest_takes_lines_that_land_later_in_a_known_batch(spark, tables_dir):
    rows = _lines("ssh", 15)
    log_sources = spark.read.parquet(f"{tables_dir}/log_sources.parquet")
    path = os.path.join(tables_dir, "store")
    for landed in (rows[:45], rows[:45] + rows[:3], rows):
        tables = {"auth_lines": _table(spark, landed), "winevent_lines": _table(spark, [])}
        store.ingest_incrementally(tables, log_sources, path)
    stored = store.read_incremental_store(spark, path)
    assert stored.count() == stored.select("line_no").distinct().count() == 96


def test_reprocessing_empties_the_days_of_a_source_switched_off(spark, tables_dir):
    log_sources = spark.read.parquet(f"{tables_dir}/log_sources.parquet")
    tables = {TABLES[k]: _table(spark, _lines(k, 30)) for k in TABLES}
    events = catalog.ingest_sources(tables, log_sources)
    path = os.path.join(tables_dir, "by_day")
    store.store_events_by_day(events, path)
    kept = store.reprocess_date_range(events.where("source = 'ssh'"), path, "2026-03-02", "2026-03-02")
    assert {r.source for r in kept.collect()} == {"ssh"}
    rest = store.read_event_store(spark, path).where("event_date <> '2026-03-02'")
    assert {r.source for r in rest.collect()} == {"ssh", "windows"}
