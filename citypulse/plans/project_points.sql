-- One row per point of interest.
SELECT project_key, user_id, project_id, CAST(i AS INTEGER) AS pos, poi[i + 1].latitude AS latitude, poi[i + 1].longitude AS longitude
FROM projects, unnest(range(len(poi))) t(i) WHERE poi IS NOT NULL
