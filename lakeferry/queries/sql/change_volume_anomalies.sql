WITH hours AS (
    SELECT hour_start, count(change_id) AS changes,
           (hour(hour_start), isodow(hour_start) > 5) AS peers
    FROM range(TIMESTAMP '2024-02-15', TIMESTAMP '2024-03-16', INTERVAL 1 HOUR) AS period(hour_start)
    LEFT JOIN workorder_changes ON date_trunc('hour', updated) = hour_start
    GROUP BY hour_start
)
SELECT hour_start, changes, expected,
       median(abs(changes - expected)) OVER (PARTITION BY peers) AS deviation,
       (changes - expected) / greatest(1.4826 * deviation, 1) AS score,
       CASE WHEN score > 3.5 THEN 'surge' WHEN score < -3.5 THEN 'drop' ELSE 'none' END AS anomaly
FROM (SELECT *, median(changes) OVER (PARTITION BY peers) AS expected FROM hours)
