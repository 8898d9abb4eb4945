-- Distinct lines of every line table with the cleaned text and a content flag.
all_lines AS (
  SELECT DISTINCT 'access_lines' AS log_table, * FROM access_lines
  UNION ALL SELECT DISTINCT 'auth_lines', * FROM auth_lines
  UNION ALL SELECT DISTINCT 'winevent_lines', * FROM winevent_lines
),
clean_lines AS (
  SELECT *, trim(replace(line, chr(65533), ''), {white_space}) AS clean
  FROM all_lines
),
content_lines AS (
  SELECT * FROM clean_lines WHERE clean <> '' AND NOT starts_with(clean, '#')
)
