SELECT key_column, key_value, count(*) AS estimated_changes,
       (sum(count(*)) OVER (PARTITION BY key_column))::BIGINT AS total_changes
FROM (
    UNPIVOT (SELECT workorder_id, account_id FROM workorder_changes)
    ON workorder_id, account_id INTO NAME key_column VALUE key_value
)
GROUP BY key_column, key_value
QUALIFY estimated_changes >= 0.005 * total_changes
