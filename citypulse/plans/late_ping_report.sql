-- Lateness per clock hour of event time.
SELECT date_trunc('hour', ts) AS hour, count(*) AS n,
  count(*) FILTER (WHERE ingest_ts > date_trunc('hour', ts) + INTERVAL 4200 SECOND) AS n_late,
  CAST(max(floor((epoch_us(ingest_ts) - epoch_us(ts)) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM pings WHERE ts IS NOT NULL GROUP BY 1
