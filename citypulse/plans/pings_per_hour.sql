-- Raw rows per clock hour of event time.
SELECT date_trunc('hour', ts) AS hour, count(*) AS n FROM pings GROUP BY 1
