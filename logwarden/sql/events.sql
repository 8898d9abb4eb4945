-- Events of loaded sources, each format from its own table.
events AS (
  SELECT * FROM access_events WHERE source IN (SELECT source_name FROM loaded_sources WHERE parser = 'apache')
  UNION ALL
  SELECT * FROM ssh_events WHERE source IN (SELECT source_name FROM loaded_sources WHERE parser = 'ssh')
  UNION ALL
  SELECT * FROM windows_events WHERE source IN (SELECT source_name FROM loaded_sources WHERE parser = 'windows')
)
