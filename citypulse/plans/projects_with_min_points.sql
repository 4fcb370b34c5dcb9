-- Projects with at least five points.
SELECT project_key, user_name, CAST(coalesce(len(poi), 0) AS BIGINT) AS n_points FROM projects
WHERE coalesce(len(poi), 0) >= 5 ORDER BY project_key
