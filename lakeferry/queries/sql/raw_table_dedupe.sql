SELECT min(loaded_at) AS loaded_at, * EXCLUDE (loaded_at), count(*) AS copies
FROM workorder_raw
GROUP BY ALL
