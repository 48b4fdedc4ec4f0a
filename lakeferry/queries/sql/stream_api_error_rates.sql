SELECT entity, window_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS NULL) AS connection_failures,
       failures / calls AS failure_rate
FROM (
    SELECT DISTINCT response_id, entity, http_status,
           time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM api_responses
)
GROUP BY entity, window_start
