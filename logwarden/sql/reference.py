"""Assemble the reference SQL statements from the fragments in this folder."""

from __future__ import annotations

from functools import cache
from pathlib import Path

from ..functions.text import WHITE_SPACE
from ..sources import grammars

HERE = Path(__file__).parent
YEAR = 2026


def _re2(pattern: str) -> str:
    """A grammar in RE2 syntax: no (?U) flag, word characters spelled out, quotes doubled."""
    p = pattern.replace("(?U)", "").replace(r"[\w.-]", r"[\pL\pN_.-]").replace(r"\w", r"[\pL\pN_]")
    return p.replace("'", "''")


def _white_space_sql() -> str:
    return " || ".join(f"chr({ord(c)})" for c in WHITE_SPACE)


@cache
def fragment(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(
        white_space=_white_space_sql(),
        access=_re2(grammars.ACCESS_PATTERN),
        ssh=_re2(grammars.SSH_PATTERN),
        windows=_re2(grammars.WINDOWS_PATTERN),
        year=YEAR,
    )


def with_fragments(names: list[str], select: str) -> str:
    head = "WITH " + ",\n".join(fragment(n) for n in names)
    if select.startswith("WITH "):
        return head + ",\n" + select[len("WITH "):]
    return head + "\n" + select


EVENTS = ["loaded_sources", "clean_lines", "access_events", "ssh_events", "windows_events", "events"]
COUNTS = EVENTS + ["counts"]

EVENT_COLS = (
    "source, file_path, line_no, log_type, timestamp, source_ip, \"user\", action, method, path, "
    "status, bytes_sent, hostname, port, auth_type, event_id, description, account"
)

# Failed logins with the number of their address's session, which ends when 30 minutes pass without one.
SESSIONS = """
        WITH failures AS (
          SELECT DISTINCT source, file_path, line_no, timestamp, source_ip, coalesce(account, "user") AS account
          FROM events WHERE action = 'failed_login' AND timestamp IS NOT NULL AND source_ip IS NOT NULL),
        gaps AS (
          SELECT *, CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY source_ip ORDER BY timestamp) < INTERVAL 30 MINUTE
                         THEN 0 ELSE 1 END AS opens,
                 count(*) OVER (PARTITION BY source_ip ORDER BY timestamp
                                RANGE BETWEEN CURRENT ROW AND INTERVAL 299999999 MICROSECOND FOLLOWING) AS within
          FROM failures),
        numbered AS (SELECT *, sum(opens) OVER (PARTITION BY source_ip ORDER BY timestamp) AS session FROM gaps),
        attacks AS (SELECT *, max(within) OVER (PARTITION BY source_ip, session) AS peak FROM numbered)"""

STATEMENTS = {
    "attack_sessions": (EVENTS, SESSIONS + """
        SELECT source_ip, min(timestamp) AS session_start, max(timestamp) AS session_end,
               CASE WHEN peak > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, count(*) AS failures, peak,
               count(DISTINCT account) AS accounts, count(DISTINCT source) AS sources
        FROM attacks WHERE peak > 10 GROUP BY source_ip, session, peak"""),
    "logins_after_attacks": (EVENTS, SESSIONS + """,
        tried AS (SELECT source, account, timestamp, min(source_ip) AS attacker FROM attacks WHERE peak > 10 GROUP BY ALL),
        logins AS (
          SELECT DISTINCT source, file_path, line_no, timestamp, coalesce(account, "user") AS account, source_ip
          FROM events WHERE action IN ('accepted_login', 'successful_login') AND timestamp IS NOT NULL)
        SELECT l.*, t.timestamp AS attacked_at, t.attacker AS attacker_ip,
               datediff('second', t.timestamp, l.timestamp) AS seconds_since,
               l.timestamp = min(l.timestamp) OVER (PARTITION BY l.source, l.account, l.source_ip) AS new_address
        FROM logins l ASOF LEFT JOIN tried t
             ON l.source = t.source AND l.account = t.account AND l.timestamp >= t.timestamp"""),
    "endpoint_report": (EVENTS, r"""
        WITH requests AS (
          SELECT DISTINCT source, file_path, line_no, CAST(timestamp AS DATE) AS day, status, bytes_sent, source_ip,
                 array_to_string(list_transform(string_split(split_part(path, '?', 1), '/'),
                                 lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{id}' ELSE x END), '/') AS endpoint,
                 floor(epoch_us(timestamp) / 300000000) AS bucket
          FROM events WHERE log_type = 'apache_access' AND timestamp IS NOT NULL),
        busiest AS (SELECT source, day, endpoint, max(n) AS peak
                    FROM (SELECT source, day, endpoint, bucket, count(*) AS n FROM requests GROUP BY ALL) GROUP BY ALL)
        SELECT source, day, endpoint, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS errors,
               count(*) FILTER (WHERE status BETWEEN 400 AND 599) / count(*) AS error_share,
               CAST(sum(coalesce(bytes_sent, 0)) AS BIGINT) AS bytes, count(DISTINCT source_ip) AS clients, any_value(peak) AS peak
        FROM requests JOIN busiest USING (source, day, endpoint) GROUP BY source, day, endpoint"""),
    "validate_log_sources": """
        SELECT source_name,
               CASE WHEN NOT enabled THEN 'disabled'
                    WHEN path IS NULL OR log_type IS NULL THEN 'skipped'
                    WHEN lower(log_type) NOT IN ('apache', 'ssh', 'windows') THEN 'error'
                    ELSE 'loaded' END AS status,
               CASE WHEN enabled AND path IS NOT NULL AND log_type IS NOT NULL
                         AND lower(log_type) IN ('apache', 'ssh', 'windows') THEN lower(log_type) END AS parser
        FROM log_sources""",
    "read_log_lines": (["clean_lines"], "SELECT log_table, source, file_path, line_no, clean AS line FROM content_lines"),
    "drop_replayed_lines": """
        SELECT log_table, batch_id, source, host, file_path, line_no, received_at, line, count(*) AS copies
        FROM (SELECT 'access_lines' AS log_table, * FROM access_lines
              UNION ALL SELECT 'auth_lines', * FROM auth_lines
              UNION ALL SELECT 'winevent_lines', * FROM winevent_lines)
        GROUP BY ALL""",
    "ingest_apache": (["clean_lines", "access_events"], f"SELECT DISTINCT {EVENT_COLS} FROM access_events"),
    "ingest_ssh": (["clean_lines", "ssh_events"], f"SELECT DISTINCT {EVENT_COLS} FROM ssh_events"),
    "ingest_windows": (["clean_lines", "windows_events"], f"SELECT DISTINCT {EVENT_COLS} FROM windows_events"),
    "ingest_sources": (EVENTS, f"SELECT DISTINCT {EVENT_COLS} FROM events"),
    "counts_by_ip": (COUNTS, "SELECT source, timestamp, source_ip, event_count FROM counts"),
    "counts_by_action": (EVENTS, """
        SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
               action, CAST(count(*) AS BIGINT) AS event_count
        FROM events WHERE timestamp IS NOT NULL AND action IS NOT NULL GROUP BY ALL"""),
    "count_statistics": (COUNTS, """
        SELECT source, n, mean, std, median, min, max, q25, q75, q75 - q25 AS iqr FROM stats"""),
    "zscore_anomalies": (COUNTS, """
        SELECT c.source, c.timestamp, c.source_ip, c.event_count,
               CASE WHEN s.std = 0 THEN 0.0 ELSE (c.event_count - s.mean) / s.std END AS z_score,
               coalesce(abs(CASE WHEN s.std = 0 THEN 0.0 ELSE (c.event_count - s.mean) / s.std END) > 3.0, false) AS is_anomaly
        FROM counts c JOIN stats s USING (source)"""),
    "iqr_anomalies": (COUNTS, """
        SELECT c.source, c.timestamp, c.source_ip, c.event_count,
               s.q25 - 1.5 * (s.q75 - s.q25) AS lower_bound, s.q75 + 1.5 * (s.q75 - s.q25) AS upper_bound,
               (c.event_count < s.q25 - 1.5 * (s.q75 - s.q25) OR c.event_count > s.q75 + 1.5 * (s.q75 - s.q25)) AS is_anomaly
        FROM counts c JOIN stats s USING (source)"""),
    "statistical_detection": (COUNTS, """
        SELECT c.source, c.timestamp, c.source_ip, c.event_count, 'zscore' AS method,
               CASE WHEN s.std = 0 THEN 0.0 ELSE (c.event_count - s.mean) / s.std END AS z_score,
               CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound,
               coalesce(abs(CASE WHEN s.std = 0 THEN 0.0 ELSE (c.event_count - s.mean) / s.std END) > 3.0, false) AS is_anomaly
        FROM counts c JOIN stats s USING (source)"""),
    "time_features": (COUNTS, """
        SELECT source, timestamp, source_ip, event_count, CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
               CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week
        FROM counts"""),
    "standardize_features": (COUNTS, """
        WITH f AS (SELECT source, timestamp, source_ip, event_count, hour(timestamp) AS h, isodow(timestamp) - 1 AS d FROM counts),
             p AS (SELECT source, avg(event_count) AS mc, stddev_pop(event_count) AS sc, avg(h) AS mh,
                          stddev_pop(h) AS sh, avg(d) AS md, stddev_pop(d) AS sd FROM f GROUP BY source)
        SELECT source, timestamp, source_ip, event_count,
               CASE WHEN sc = 0 THEN 0.0 ELSE (event_count - mc) / sc END AS z_event_count,
               CASE WHEN sh = 0 THEN 0.0 ELSE (h - mh) / sh END AS z_hour,
               CASE WHEN sd = 0 THEN 0.0 ELSE (d - md) / sd END AS z_weekday
        FROM f JOIN p USING (source)"""),
    "zscore_threshold_sweep": (COUNTS, """
        WITH z AS (SELECT c.source, CASE WHEN s.std = 0 THEN 0.0 ELSE (c.event_count - s.mean) / s.std END AS z
                   FROM counts c JOIN stats s USING (source)),
             t AS (SELECT unnest([2.0, 2.5, 3.0]) AS threshold)
        SELECT source, CAST(threshold AS DOUBLE) AS threshold, count(*) AS buckets,
               count(*) FILTER (WHERE abs(z) > threshold) AS flagged,
               (count(*) FILTER (WHERE abs(z) > threshold)) / count(*) AS flagged_share
        FROM z, t GROUP BY ALL"""),
    "brute_force": (EVENTS, """
        SELECT source, 'brute_force_login' AS alert_type,
               CASE WHEN n > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, timestamp, source_ip,
               n AS event_count, CAST(10 AS BIGINT) AS threshold,
               'Detected ' || n || ' failed logins from ' || source_ip || ' in 5 min' AS description
        FROM (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
                     source_ip, CAST(count(*) AS BIGINT) AS n
              FROM (SELECT DISTINCT * FROM events)
              WHERE action = 'failed_login' AND timestamp IS NOT NULL AND source_ip IS NOT NULL GROUP BY ALL)
        WHERE n > 10"""),
    "port_scan": (EVENTS, """
        SELECT source, 'port_scan' AS alert_type, 'HIGH' AS severity, timestamp, source_ip,
               u AS unique_ports, n AS total_connections,
               'Potential port scan: ' || u || ' unique ports from ' || source_ip AS description
        FROM (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT) * 3600000000) AS timestamp,
                     source_ip, CAST(count(DISTINCT port) AS BIGINT) AS u, CAST(count(*) AS BIGINT) AS n
              FROM (SELECT DISTINCT * FROM events)
              WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL GROUP BY ALL)
        WHERE u > 50"""),
    "http_error_spike": (EVENTS, """
        SELECT source, 'http_error_spike' AS alert_type, 'WARNING' AS severity, timestamp, n AS error_count,
               CAST(50 AS BIGINT) AS threshold, 'Detected ' || n || ' HTTP errors in 5 min' AS description
        FROM (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
                     CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 599) AS BIGINT) AS n
              FROM (SELECT DISTINCT * FROM events)
              WHERE timestamp IS NOT NULL AND status IS NOT NULL GROUP BY ALL)
        WHERE n > 50"""),
    "unique_ip_surge": (EVENTS, """
        SELECT source, 'unique_ip_surge' AS alert_type, 'WARNING' AS severity, timestamp, u AS unique_ips, n AS events
        FROM (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT) * 3600000000) AS timestamp,
                     CAST(count(DISTINCT source_ip) AS BIGINT) AS u, CAST(count(*) AS BIGINT) AS n
              FROM (SELECT DISTINCT * FROM events) WHERE timestamp IS NOT NULL GROUP BY ALL)
        WHERE u > 100"""),
    "quarantine_unparsed_lines": (EVENTS, """
        SELECT l.source, s.parser AS log_type, l.file_path, l.line_no, l.line
        FROM content_lines l JOIN loaded_sources s ON l.source = s.source_name
        WHERE (s.parser = 'apache' AND l.log_table = 'access_lines' AND NOT regexp_matches(l.clean, '{access}'))
           OR (s.parser = 'ssh' AND l.log_table = 'auth_lines' AND NOT regexp_matches(l.clean, '{ssh}'))
           OR (s.parser = 'windows' AND l.log_table = 'winevent_lines' AND NOT regexp_matches(l.clean, '{windows}'))"""),
    "parse_error_report": (EVENTS, """
        WITH mine AS (
          SELECT l.*, s.parser FROM clean_lines l JOIN loaded_sources s ON l.source = s.source_name
          WHERE l.log_table = CASE s.parser WHEN 'apache' THEN 'access_lines' WHEN 'ssh' THEN 'auth_lines' ELSE 'winevent_lines' END),
        raw AS (
          SELECT source, count(*) AS rows FROM (
            SELECT source FROM access_lines UNION ALL SELECT source FROM auth_lines UNION ALL SELECT source FROM winevent_lines)
          GROUP BY source),
        ev AS (SELECT source, count(*) AS events, count(*) FILTER (WHERE timestamp IS NULL) AS no_time
               FROM (SELECT DISTINCT * FROM events) GROUP BY source),
        per AS (
          SELECT source, count(*) AS lines,
                 count(*) FILTER (WHERE clean = '' OR starts_with(clean, '#')) AS skipped
          FROM mine GROUP BY source)
        SELECT s.source_name AS source, coalesce(per.lines, 0) AS lines, coalesce(per.skipped, 0) AS skipped,
               coalesce(per.lines, 0) - coalesce(per.skipped, 0) - coalesce(ev.events, 0) AS unparsed,
               coalesce(ev.events, 0) AS events, coalesce(ev.no_time, 0) AS no_time,
               coalesce(raw.rows, 0) - coalesce(per.lines, 0) AS replayed
        FROM loaded_sources s LEFT JOIN per ON per.source = s.source_name
             LEFT JOIN ev ON ev.source = s.source_name LEFT JOIN raw ON raw.source = s.source_name"""),
    "ingest_windows_strict": (["clean_lines", "windows_events"], f"""
        SELECT DISTINCT {EVENT_COLS} FROM windows_events w
        JOIN (SELECT file_path, line_no FROM content_lines
              WHERE log_table = 'winevent_lines' AND regexp_matches(clean, '{{windows_strict}}')) s
        USING (file_path, line_no)"""),
    "ingest_apache_utc": (["clean_lines", "access_events"], r"""
        SELECT DISTINCT a.source, a.file_path, a.line_no, a.log_type,
               CASE WHEN regexp_matches(m.g.tm, '^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[+-][0-9]{4}$')
                    THEN timezone('UTC', try_strptime(regexp_replace(m.g.tm, '\s+', ' ', 'g'), '%d/%b/%Y:%H:%M:%S %z')) END AS timestamp,
               a.source_ip, a."user", a.action, a.method, a.path, a.status, a.bytes_sent, a.hostname, a.port,
               a.auth_type, a.event_id, a.description, a.account
        FROM access_events a JOIN access_match m USING (source, file_path, line_no)"""),
    "store_events_by_day": (EVENTS, f"""
        SELECT DISTINCT {EVENT_COLS}, CAST(timestamp AS DATE) AS event_date FROM events"""),
    "reprocess_date_range": (EVENTS, f"""
        SELECT DISTINCT {EVENT_COLS}, CAST(timestamp AS DATE) AS event_date FROM events
        WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-03-09' AND DATE '2026-03-15'"""),
    "ingest_resume_after_stop": (EVENTS, f"SELECT DISTINCT {EVENT_COLS} FROM events"),
    "rule_findings": (EVENTS, """
        WITH ev AS (SELECT DISTINCT * FROM events WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL),
        bf AS (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS ts,
                      source_ip, CAST(count(*) AS BIGINT) AS n
               FROM ev WHERE action = 'failed_login' GROUP BY ALL),
        ps AS (SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 3600000000) AS BIGINT) * 3600000000) AS ts,
                      source_ip, CAST(count(DISTINCT port) AS BIGINT) AS u, CAST(count(*) AS BIGINT) AS n
               FROM ev GROUP BY ALL)
        SELECT source, 1 AS rule_order, 'brute_force_login' AS alert_type,
               CASE WHEN n > 20 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, ts AS timestamp, source_ip,
               n AS event_count, CAST(10 AS BIGINT) AS threshold, CAST(NULL AS BIGINT) AS unique_ports,
               CAST(NULL AS BIGINT) AS total_connections,
               'Detected ' || n || ' failed logins from ' || source_ip || ' in 5 min' AS description
        FROM bf WHERE n > 10
        UNION ALL
        SELECT source, 2, 'port_scan', 'HIGH', ts, source_ip, NULL, NULL, u, n,
               'Potential port scan: ' || u || ' unique ports from ' || source_ip
        FROM ps WHERE u > 50"""),
    "upsert_bucket_counts": (EVENTS, """
        SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
               source_ip, CAST(count(*) AS BIGINT) AS event_count,
               bool_or(received_at >= TIMESTAMP '2026-03-20 00:00:00') AS changed
        FROM (SELECT DISTINCT * FROM events) WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL
        GROUP BY 1, 2, 3"""),
    "apply_retention": """
        SELECT * FROM alert_history WHERE ts > TIMESTAMP '2026-03-30 00:00:00' - INTERVAL 90 DAY""",
}


def reference_sql(name: str) -> str:
    st = STATEMENTS[name]
    if isinstance(st, str):
        return st.strip()
    names, select = st
    select = select.replace("{windows_strict}", _re2(grammars.WINDOWS_STRICT)).replace(
        "{access}", _re2(grammars.ACCESS_PATTERN)).replace(
        "{ssh}", _re2(grammars.SSH_PATTERN)).replace("{windows}", _re2(grammars.WINDOWS_PATTERN))
    return with_fragments(names, select.strip())


def all_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in STATEMENTS}
