"""Formats and rules that a user passes to a run, over made-up lines."""

from pyspark.sql import functions as F

from logwarden.operators.rules import rule_findings
from logwarden.plans.custom import ISO_SSH, custom_detection, password_spray
from logwarden.sources import catalog
from logwarden.sources.catalog import LogFormat

from .helpers import line_rows, sources


def test_iso_lines_and_password_spray(spark):
    stamps = ["2026-03-02T10:00:0{}Z", "2026-03-02T10:00:0{}.25+01:00", "2026-02-30T10:00:0{}-05:00", "2026-03-02 10:00:0{}Z"]
    lines = [f"{s.format(i)} host sshd[7]: Failed password for invalid user u{i} from 10.0.0.1 port {i} ssh2" for s in stamps[:2] for i in range(6)]
    lines += [stamps[2].format(1) + " host sshd[7]: Accepted publickey for ann from 10.0.0.2 port 22", stamps[3].format(1) + lines[0][20:]]
    auth = line_rows(spark, lines)
    tables = {"access_lines": auth.limit(0), "auth_lines": auth, "winevent_lines": auth.limit(0)}
    settings = sources(spark, [("src", "SSH", "/x", True)])
    events = catalog.parse_sources(tables, settings, formats=[ISO_SSH])
    assert events.count() == 13
    last = events.where("action = 'accepted_login'").first()
    assert (last.timestamp, last.user, last.auth_type, last.hostname, last.port) == (None, "ann", "publickey", "host", 22)
    found = custom_detection(tables, settings, [ISO_SSH], [password_spray])
    assert sorted((r.alert_type, r.event_count, r.accounts) for r in found.collect()) == [("brute_force_login", 12, None), ("password_spray", 12, 6)]
    assert custom_detection(tables, settings).count() == rule_findings(catalog.parse_sources(tables, settings)).count() == 0


def test_a_new_log_type_and_rule(spark):
    lines = line_rows(spark, ["# header", "10.0.0.3 deny", "  10.0.0.3 deny ", "10.0.0.4 allow"], source="fw")
    tables = {"access_lines": lines.limit(0), "auth_lines": lines.limit(0), "winevent_lines": lines}
    settings = sources(spark, [("fw", "Firewall", "/x", True), ("other", "unknown", "/y", True)])

    def parse(content):
        words = F.split("clean", " ")
        return content.select("source", "file_path", "line_no", words[0].alias("source_ip"), words[1].alias("action"))

    def denied(events):
        hits = events.where("action = 'deny'").groupBy("source", "source_ip").agg(F.count(F.lit(1)).alias("event_count"))
        return hits.select("*", F.lit("denied").alias("alert_type"), F.lit("edge").alias("zone"))

    found = custom_detection(tables, settings, [LogFormat("firewall", parse)], [denied]).collect()
    assert [(r.source, r.alert_type, r.source_ip, r.event_count, r.zone, r.severity) for r in found] == [("fw", "denied", "10.0.0.3", 2, "edge", None)]
