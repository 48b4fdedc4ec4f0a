WITH {{change_log}},
closing AS (
    SELECT day, lower(trim(status, ' ')) AS status, amount, due_date
    FROM (SELECT DATE '2024-02-15' + unnest(range(30))::INTEGER AS day)
    JOIN log ON op IS NULL OR updated < day + 1
    QUALIFY place = max(place) OVER (PARTITION BY day, workorder_id) AND live
)
SELECT day, status, count(*) AS workorders, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (due_date < day) AS overdue
FROM closing
GROUP BY day, status
