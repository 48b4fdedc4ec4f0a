WITH urls AS (
    SELECT run_id, url,
           min(attempt) FILTER (http_status = 200 AND attempt BETWEEN 0 AND 5) AS succeeded_in
    FROM api_responses
    GROUP BY run_id, url
    HAVING bool_or(attempt = 0)
)
SELECT run_id, round_no::INTEGER AS round_no, count(*) AS requested,
       count(*) FILTER (round_no = succeeded_in) AS succeeded, requested - succeeded AS failed,
       coalesce(list(url ORDER BY url) FILTER (round_no = 5 AND succeeded_in IS NULL), [])
           AS given_up
FROM (SELECT *, unnest(generate_series(0, coalesce(succeeded_in, 5))) AS round_no FROM urls)
GROUP BY run_id, round_no
