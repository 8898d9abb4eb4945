-- Sources a run loads, with their lower-case parser name.
loaded_sources AS (
  SELECT source_name, lower(log_type) AS parser
  FROM log_sources
  WHERE enabled AND path IS NOT NULL AND log_type IS NOT NULL
    AND lower(log_type) IN ('apache', 'ssh', 'windows')
)
