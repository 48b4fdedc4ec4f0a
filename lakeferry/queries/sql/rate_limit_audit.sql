WITH calls AS (
    SELECT *,
           count(*) OVER (
               PARTITION BY run_id ORDER BY epoch_us(requested_at) RANGE 4999999 PRECEDING
           ) AS crowd
    FROM (SELECT DISTINCT response_id, run_id, requested_at, http_status FROM api_responses)
)
SELECT run_id, count(*) AS requests, max(crowd) AS peak_load,
       count(*) FILTER (crowd > 10) AS over_limit,
       min(requested_at) FILTER (crowd > 10) AS first_breach_at,
       count(*) FILTER (http_status = 429) AS refused,
       count(*) FILTER (http_status = 429 AND crowd > 10) AS refused_over_limit
FROM calls
GROUP BY run_id
