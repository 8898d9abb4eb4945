-- Five-minute counts per source and address, and their per-source statistics.
counts AS (
  SELECT source, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS timestamp,
         source_ip, CAST(count(*) AS BIGINT) AS event_count
  FROM events WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL
  GROUP BY ALL
),
stats AS (
  SELECT source, count(*) AS n, avg(event_count) AS mean,
         CASE WHEN count(*) > 1 THEN stddev_samp(event_count) END AS std,
         stddev_pop(event_count) AS sd_pop,
         quantile_cont(event_count, 0.25) AS q25, quantile_cont(event_count, 0.5) AS median,
         quantile_cont(event_count, 0.75) AS q75,
         CAST(min(event_count) AS DOUBLE) AS min, CAST(max(event_count) AS DOUBLE) AS max
  FROM counts GROUP BY source
)
