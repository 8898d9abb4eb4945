"""JSON, CSV, digest and chat reports, and the report writer (alerts are made up for the tests)."""

import csv
import glob
import json
import os

from logwarden.operators import reports as rp

from .helpers import at

SCHEMA = (
    "source string, alert_type string, severity string, rule_severity string, timestamp timestamp_ntz, "
    "source_ip string, details map<string,string>, context map<string,string>, count_source_ip string, alert_id string"
)


def _reported(spark, n_each=1):
    rows = []
    i = 0
    for _ in range(n_each):
        i += 1
        rows.append(("s", "brute_force_login", "CRITICAL", "HIGH", at(i * 300), "10.0.0.1",
                     {"source_ip": "10.0.0.1", "event_count": "12", "threshold": "10"},
                     {"description": "Detected 12 failed logins from 10.0.0.1 in 5 min"}, "10.0.0.1", f"ALERT_{i:06d}"))
        i += 1
        rows.append(("s", "port_scan", "CRITICAL", "HIGH", at(i * 300), "10.0.0.2",
                     {"source_ip": "10.0.0.2", "unique_ports": "51", "total_connections": "70"},
                     {"description": "Potential port scan: 51 unique ports from 10.0.0.2"}, "10.0.0.2", f"ALERT_{i:06d}"))
        i += 1
        rows.append(("s", "statistical_anomaly", "WARNING", None, at(i * 300), None,
                     {"event_count": "99"}, {}, "10.0.0.3", f"ALERT_{i:06d}"))
    return spark.createDataFrame(rows, SCHEMA)


def test_json_objects_with_integers(spark):
    out = {r.alert_id: json.loads(r.json) for r in rp.export_json(_reported(spark)).collect()}
    first = out["ALERT_000001"]
    assert first == {
        "alert_id": "ALERT_000001", "alert_type": "brute_force_login", "severity": "CRITICAL",
        "timestamp": "2025-12-05T14:05:00",
        "details": {"source_ip": "10.0.0.1", "event_count": 12, "threshold": 10},
        "context": {"description": "Detected 12 failed logins from 10.0.0.1 in 5 min"},
    }
    assert out["ALERT_000003"]["context"] == {}


def test_csv_columns_sorted_over_all_keys(spark):
    df = rp.export_csv(_reported(spark))
    assert df.columns == [
        "alert_id", "alert_type", "detail_event_count", "detail_source_ip", "detail_threshold",
        "detail_total_connections", "detail_unique_ports", "severity", "timestamp",
    ]
    third = df.where("alert_id = 'ALERT_000003'").first()
    assert (third.detail_event_count, third.detail_source_ip, third.timestamp) == ("99", "", "2025-12-05T14:15:00")


def test_digest_text(spark):
    report = rp.alert_digest(_reported(spark)).first().report
    lines = report.split("\n")
    assert lines[0] == "Security Alert Summary (3 alerts)"
    assert lines[1] == "=" * 50
    assert "CRITICAL (2):" in lines and "WARNING (1):" in lines
    assert lines.index("CRITICAL (2):") < lines.index("WARNING (1):")
    assert "[CRITICAL] BRUTE FORCE LOGIN" in lines
    assert "  Source Ip: 10.0.0.1" in lines and "  Event Count: 12" in lines
    assert lines.index("  Source Ip: 10.0.0.1") < lines.index("  Event Count: 12")
    assert "    - description: Detected 12 failed logins from 10.0.0.1 in 5 min" in lines
    assert lines[-1] == "End of Report"
    assert rp.alert_digest(_reported(spark).where("false")).first().report == ""


def test_chat_summary_first_ten(spark):
    out = rp.chat_summary(_reported(spark, n_each=4)).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 11))
    assert out[0].total == 12 and out[0].header == "*Security Alert Summary* (12 alerts)"
    assert out[0].section.startswith("*[CRITICAL]* brute_force_login\n[CRITICAL] BRUTE FORCE LOGIN")
    payload = json.loads(rp.chat_payload(rp.chat_summary(_reported(spark, 4))).first().payload)
    assert len(payload["blocks"]) == 12 and payload["blocks"][1] == {"type": "divider"}


def test_write_reports_files_read_back(spark, out_dir):
    alerts = _reported(spark)
    rows = {r.format: r for r in rp.write_reports(alerts, out_dir, "WARNING").collect()}
    assert {f: r.alerts for f, r in rows.items()} == {"text": 3, "json": 3, "csv": 3}
    objs = [json.loads(line) for p in sorted(glob.glob(os.path.join(rows["json"].path, "part-*")))
            for line in open(p)]
    assert [o["alert_id"] for o in objs] == ["ALERT_000001", "ALERT_000002", "ALERT_000003"]
    parts = sorted(glob.glob(os.path.join(rows["csv"].path, "part-*.csv")))
    with open(parts[0]) as fh:
        header = next(csv.reader(fh))
    assert header[0] == "alert_id" and header[-1] == "timestamp"
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(rows["text"].path, "part-*"))))
    assert text.rstrip("\n") == rp.alert_digest(alerts).first().report
    again = rp.write_reports(alerts, out_dir, "CRITICAL").collect()
    assert {r.alerts for r in again} == {2}
