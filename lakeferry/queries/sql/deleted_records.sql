WITH {{runs}},
checks AS (
    SELECT entity, max(run_date) AS checked_on FROM runs WHERE complete AND is_full GROUP BY entity
),
existing AS (
    SELECT entity, record_id FROM listed JOIN checks USING (entity)
    WHERE is_full AND run_date = checked_on
)
SELECT entity, record_id, max(run_date) AS last_listed_on, checked_on
FROM listed JOIN checks USING (entity) ANTI JOIN existing USING (entity, record_id)
WHERE run_date < checked_on
GROUP BY entity, record_id, checked_on
