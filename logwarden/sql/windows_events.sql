-- Windows security events of every content line of winevent_lines.
windows_match AS (
  SELECT source, file_path, line_no, received_at,
         regexp_extract(clean, '{windows}', ['dt', 'clock', 'eid', 'qdesc', 'bdesc', 'ip', 'acct']) AS g
  FROM content_lines
  WHERE log_table = 'winevent_lines' AND regexp_matches(clean, '{windows}')
),
windows_events AS (
  SELECT source, file_path, line_no, 'windows_event' AS log_type,
         CASE WHEN regexp_matches(g.dt || ' ' || g.clock, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
              THEN try_strptime(g.dt || ' ' || g.clock, '%Y-%m-%d %H:%M:%S') END AS timestamp,
         g.ip AS source_ip, CAST(NULL AS VARCHAR) AS "user",
         CASE TRY_CAST(g.eid AS INTEGER) WHEN 4625 THEN 'failed_login' WHEN 4624 THEN 'successful_login'
              WHEN 4688 THEN 'process_creation' WHEN 4697 THEN 'service_installed' ELSE 'unknown' END AS action,
         CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS path,
         CAST(NULL AS INTEGER) AS status, CAST(NULL AS BIGINT) AS bytes_sent,
         CAST(NULL AS VARCHAR) AS hostname, CAST(NULL AS INTEGER) AS port,
         CAST(NULL AS VARCHAR) AS auth_type, TRY_CAST(g.eid AS INTEGER) AS event_id,
         CASE WHEN g.qdesc <> '' THEN g.qdesc ELSE g.bdesc END AS description,
         g.acct AS account, received_at
  FROM windows_match
)
