-- Valid requests, first per requested range.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(to_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(to_start, '%Y-%m-%dT%H:%M:%S') END AS start_ts,
    CASE WHEN regexp_full_match(to_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(to_end, '%Y-%m-%dT%H:%M:%S') END AS end_ts
  FROM mining_requests
), valid AS (
  SELECT request_id, to_start, to_end, start_ts, end_ts, requested_at,
    coalesce(support, 0.05) AS support, coalesce(confidence, 0.8) AS confidence
  FROM parsed
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts < end_ts
    AND (support IS NULL OR (support > 0 AND support <= 1))
    AND (confidence IS NULL OR (confidence >= 0 AND confidence <= 1))
), admitted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY to_start, to_end ORDER BY requested_at, request_id) AS k FROM valid
  ) WHERE k = 1
)
SELECT request_id, start_ts, end_ts, support, confidence FROM admitted
