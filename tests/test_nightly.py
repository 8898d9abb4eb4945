"""Nightly runs over lines that arrive late, stopped and resumed, against detection over all lines known at each run."""

import datetime as dt

from pyspark.sql import functions as F

from logwarden.operators.rules import rule_findings
from logwarden.plans.nightly import run_nightly, stored_findings
from logwarden.schemas import LINE_SCHEMA
from logwarden.sources import catalog

from .helpers import sources

START = dt.datetime(2026, 3, 2)
KEY = ["source", "alert_type", "timestamp", "source_ip"]


def made_up_lines(spark):
    """Failed logins from made-up addresses; some lines of each burst are received days later."""
    rows, n = [], 0
    for address, failures, delays in [
        ("10.0.0.1", 12, [0]), ("10.0.0.2", 12, [0, 40]), ("10.0.0.3", 25, [0, 30, 60]), ("10.0.0.4", 11, [6]),
        ("10.0.0.5", 8, [0]), ("10.0.0.6", 60, [0, 27]),
    ]:
        for i in range(failures):
            n += 1
            at = START + dt.timedelta(seconds=3 * i)
            text = f"{at:%b %d %H:%M:%S} host sshd[1]: Failed password for root from {address} port {2000 + i} ssh2"
            row = (1, "src", "h", "/f", n, at + dt.timedelta(hours=delays[i % len(delays)]), text)
            rows += [row, row] if i % 5 == 0 else [row]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_runs_store_what_each_run_finds_first(spark, out_dir):
    lines = made_up_lines(spark)
    tables = {"access_lines": lines.limit(0), "auth_lines": lines, "winevent_lines": lines.limit(0)}
    settings = sources(spark, [("src", "ssh", "/x", True)])
    expected = {}
    for day in range(5):
        run_at = START + dt.timedelta(days=day, hours=6)
        known = {n: df.where(F.col("received_at") < F.lit(run_at).cast("timestamp_ntz")) for n, df in tables.items()}
        for r in rule_findings(catalog.parse_sources(known, settings)).collect():
            expected.setdefault(tuple(r[k] for k in KEY), (run_at, r.severity, r.event_count, r.unique_ports, r.total_connections))
    assert len({v[0] for v in expected.values()}) > 2

    def stored():
        rows = stored_findings(spark, out_dir).collect()
        got = {tuple(r[k] for k in KEY): (r.run_at, r.severity, r.event_count, r.unique_ports, r.total_connections) for r in rows}
        assert len(got) == len(rows)
        return got

    assert run_nightly(tables, settings, out_dir, stop_after=1) == 1
    assert stored() == {k: v for k, v in expected.items() if v[0] == START + dt.timedelta(hours=6)}
    assert run_nightly(tables, settings, out_dir, at_once=2) > 2
    assert stored() == expected
    assert run_nightly(tables, settings, out_dir) == 0
    assert stored() == expected
