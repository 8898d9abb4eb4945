-- SSH login events of every content line of auth_lines, in year {year}.
ssh_match AS (
  SELECT source, file_path, line_no, received_at,
         regexp_extract(clean, '{ssh}', ['mon', 'dd', 'clock', 'host', 'failed', 'fuser', 'acc', 'auth', 'auser', 'ip', 'port']) AS g
  FROM content_lines
  WHERE log_table = 'auth_lines' AND regexp_matches(clean, '{ssh}')
),
ssh_events AS (
  SELECT source, file_path, line_no, 'ssh_auth' AS log_type,
         CASE WHEN regexp_matches(g.mon || ' ' || g.dd || ' ' || g.clock, '^[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
              THEN try_strptime('{year} ' || g.mon || ' ' || g.dd || ' ' || g.clock, '%Y %b %d %H:%M:%S') END AS timestamp,
         g.ip AS source_ip,
         CASE WHEN g.failed = 'Failed' THEN g.fuser ELSE g.auser END AS "user",
         CASE WHEN g.failed = 'Failed' THEN 'failed_login' ELSE 'accepted_login' END AS action,
         CAST(NULL AS VARCHAR) AS method, CAST(NULL AS VARCHAR) AS path,
         CAST(NULL AS INTEGER) AS status, CAST(NULL AS BIGINT) AS bytes_sent,
         g.host AS hostname, TRY_CAST(g.port AS INTEGER) AS port,
         CASE WHEN g.failed = 'Failed' THEN NULL ELSE g.auth END AS auth_type,
         CAST(NULL AS INTEGER) AS event_id, CAST(NULL AS VARCHAR) AS description,
         CAST(NULL AS VARCHAR) AS account, received_at
  FROM ssh_match
)
