-- Web access events of every content line of access_lines.
access_match AS (
  SELECT source, file_path, line_no, received_at,
         regexp_extract(clean, '{access}', ['ip', 'ident', 'usr', 'tm', 'req', 'status', 'size']) AS g
  FROM content_lines
  WHERE log_table = 'access_lines' AND regexp_matches(clean, '{access}')
),
access_events AS (
  SELECT source, file_path, line_no, 'apache_access' AS log_type,
         CASE WHEN regexp_matches(split_part(g.tm, ' ', 1), '^[0-9]{{1,2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
              THEN try_strptime(split_part(g.tm, ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS timestamp,
         g.ip AS source_ip,
         nullif(g.usr, '-') AS "user",
         CAST(NULL AS VARCHAR) AS action,
         coalesce(nullif(regexp_split_to_array(trim(g.req), '\s+')[1], ''), 'UNKNOWN') AS method,
         coalesce(nullif(regexp_split_to_array(trim(g.req), '\s+')[2], ''), '/') AS path,
         TRY_CAST(g.status AS INTEGER) AS status,
         CASE WHEN g.size = '-' THEN 0 ELSE TRY_CAST(g.size AS BIGINT) END AS bytes_sent,
         CAST(NULL AS VARCHAR) AS hostname, CAST(NULL AS INTEGER) AS port,
         CAST(NULL AS VARCHAR) AS auth_type, CAST(NULL AS INTEGER) AS event_id,
         CAST(NULL AS VARCHAR) AS description, CAST(NULL AS VARCHAR) AS account, received_at
  FROM access_match
)
