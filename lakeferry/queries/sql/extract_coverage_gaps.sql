WITH {{runs}},
uncovered AS (
    SELECT entity, run_date,
           run_date - (row_number() OVER (PARTITION BY entity ORDER BY run_date))::INTEGER AS stretch
    FROM (
        SELECT DISTINCT entity, DATE '2024-02-15' + unnest(range(30))::INTEGER AS run_date
        FROM entity_columns
    )
    ANTI JOIN (FROM runs WHERE complete) USING (entity, run_date)
),
gaps AS (
    SELECT entity, min(run_date) AS gap_start, max(run_date) AS gap_end, count(*)::INTEGER AS nights
    FROM uncovered GROUP BY entity, stretch
)
SELECT gaps.*,
       count(*) FILTER (NOT complete AND run_date BETWEEN gap_start AND gap_end) AS aborted_runs,
       min(run_date) FILTER (complete AND is_full AND run_date > gap_end) AS healed_on
FROM gaps LEFT JOIN runs USING (entity)
GROUP BY ALL
