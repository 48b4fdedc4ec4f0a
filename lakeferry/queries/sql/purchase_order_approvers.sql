WITH RECURSIVE {{documents}},
employees AS MATERIALIZED (
    SELECT record_id AS id,
           coalesce(strings['$.purchaseorderapprover.id'], strings['$.supervisor.id']) AS above,
           numbers['$.purchaseorderapprovallimit']::DOUBLE AS approval_limit
    FROM current_documents WHERE entity = 'employee'
),
purchase_orders AS MATERIALIZED (
    SELECT record_id AS order_id, numbers['$.total']::DOUBLE AS total,
           strings['$.employee.id'] AS requester_id
    FROM current_documents WHERE entity = 'purchaseorder'
),
walks AS (
    SELECT id AS origin, id, above, approval_limit, [id] AS visited FROM employees
    UNION ALL
    SELECT origin, next.id, next.above, next.approval_limit, list_append(visited, next.id)
    FROM walks JOIN employees AS next ON next.id = walks.above
    WHERE next.id NOT IN visited
)
SELECT order_id, total, requester_id, arg_min(id, len(visited)) AS approver_id,
       (min(len(visited)) - 1)::INTEGER AS hops
FROM purchase_orders
LEFT JOIN walks ON origin = requester_id AND id <> origin AND approval_limit >= total
GROUP BY order_id, total, requester_id
