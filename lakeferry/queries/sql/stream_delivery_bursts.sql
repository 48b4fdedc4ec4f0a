WITH marked AS (
    SELECT *,
           received_at - lag(received_at) OVER (PARTITION BY entity ORDER BY received_at)
               > INTERVAL 120 SECOND AS starts_burst
    FROM (SELECT DISTINCT * FROM api_responses)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY entity ORDER BY received_at) AS burst
    FROM marked
)
SELECT entity, min(received_at) AS first_at, max(received_at) AS last_at,
       last_at + INTERVAL 120 SECOND AS settled_at, count(*) AS responses,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM numbered
GROUP BY entity, burst
