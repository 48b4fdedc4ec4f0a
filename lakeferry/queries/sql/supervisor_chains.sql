WITH RECURSIVE {{documents}},
employees AS MATERIALIZED (
    SELECT record_id AS employee_id, strings['$.supervisor.id'] AS supervisor_id
    FROM current_documents WHERE entity = 'employee'
),
-- Walking down from the tops never reaches a loop.
reached AS (
    SELECT employee_id, employee_id AS top_id, 0 AS depth,
           CASE WHEN supervisor_id IS NULL THEN 'rooted' ELSE 'broken' END AS state
    FROM employees
    WHERE supervisor_id IS NULL OR supervisor_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT employees.employee_id, top_id, depth + 1, state
    FROM reached JOIN employees ON supervisor_id = reached.employee_id
)
SELECT employee_id, supervisor_id, coalesce(state, 'loop') AS chain_state, top_id, depth
FROM employees LEFT JOIN reached USING (employee_id)
