"""Attacker report, timeline, login audit and configured runs on a few made-up events."""

import pytest
from pyspark.sql import functions as F

from logwarden import jobs
from logwarden.operators import rules
from logwarden.plans import detection as dp
from logwarden.plans import investigate as iv
from logwarden.plans.settings import RunSettings, configured_run
from logwarden.schemas import ALERT_HISTORY_SCHEMA

from .helpers import T0, at, events


def _event(number, seconds, action="failed_login", ip="192.0.2.7", account="root"):
    return {"source": "ssh", "file_path": "/f", "line_no": number, "timestamp": at(seconds), "source_ip": ip,
            "action": action, "account": account, "port": number}


@pytest.fixture(scope="module")
def attack(spark):
    guesses = [_event(i, i, account=f"user{i % 3}") for i in range(12)]
    logins = [_event(20, 3 * 3600, "accepted_login"), _event(21, 86_400, "accepted_login"),
              _event(22, 86_401, "accepted_login", ip="192.0.2.8")]
    return events(spark, guesses + logins).cache()


def test_attacker_report(spark, attack):
    old = [(1, "ALERT_000001", "port_scan", "CRITICAL", "HIGH", at(-60), "192.0.2.7", "{}", None, T0)] * 2
    history = spark.createDataFrame(old, ALERT_HISTORY_SCHEMA)
    row, = iv.attacker_report(attack, rules.rule_findings(attack), history).collect()
    assert row.asDict() == {
        "source_ip": "192.0.2.7", "severity": "HIGH", "findings": 1, "first_finding": T0, "sources": 1, "events": 14,
        "first_seen": T0, "last_seen": at(86_400), "failed_logins": 12, "accounts_tried": 3, "logins_after": 2,
        "earlier_alerts": 1,
    }


def test_timeline_shows_quiet_hours(attack):
    rows = iv.activity_timeline(attack, dp.statistical_detection(attack), rules.rule_findings(attack)).orderBy("hour").collect()
    assert len(rows) == 25 and [r.events for r in rows[:5]] == [12, 0, 0, 1, 0]
    assert rows[1].rolling_avg == 6 and rows[0].rule_hits == 1 and rows[24].addresses == 2


def test_login_audit_names_new_addresses_once(attack):
    rows = {(r.account, r.day.day): r for r in iv.login_audit(attack).collect()}
    assert rows["root", 5].new_addresses == 1 and rows["root", 6].new_addresses == 1
    assert rows["root", 6].addresses == 2 and rows["user0", 5].failures == 4


def test_switching_a_detector_off_removes_only_its_rows(attack, out_dir):
    full = configured_run(attack, RunSettings(), f"{out_dir}/all").collect()
    fewer = configured_run(attack, RunSettings(forest=False), f"{out_dir}/fewer").collect()
    assert sorted(map(str, fewer)) == sorted(str(r) for r in full if r.detector != "ml")
    quiet = configured_run(attack, RunSettings(brute_force=False), f"{out_dir}/quiet")
    assert quiet.where(F.col("detector") == "rules").count() == 0
    with pytest.raises(ValueError):
        configured_run(attack, RunSettings(statistical_method="guess"), f"{out_dir}/never")


def test_endpoint_report(spark):
    def request(number, seconds, path, status, ip, size):
        return {"source": "web", "file_path": "/f", "line_no": number, "timestamp": at(seconds), "log_type": "apache_access",
                "path": path, "status": status, "source_ip": ip, "bytes_sent": size}

    rows = [request(1, 0, "/api/v1/items/42?x=1", 200, "a", 5), request(2, 299, "/api/v1/items/7", 500, "a", None),
            request(3, 300, "/api/v1/items/1", 404, "b", 1), request(4, 1, "/7/a7//9/", 200, "a", 0), request(4, 1, "/7/a7//9/", 200, "a", 0)]
    got = {r.endpoint: tuple(r)[3:] for r in iv.endpoint_report(events(spark, rows)).collect()}
    assert got == {"/api/v1/items/{id}": (3, 2, 2 / 3, 6, 2, 2), "/{id}/a7//{id}/": (1, 0, 0.0, 0, 1, 1)}


def test_an_alert_has_a_line_for_each_event_it_counts(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    evidence = jobs.alert_evidence(spark, tables).groupBy("alert_id").count().collect()
    alerts = jobs.full_detection_run(spark, tables, str(tmp_path)).collect()
    counted = {a.alert_id: int(a.details.get("total_connections") or a.details["event_count"]) for a in alerts}
    assert {r.alert_id: r["count"] for r in evidence} == counted and counted
