WITH {{change_log}}
SELECT op, sum(old)::BIGINT AS rows_before, sum(new)::BIGINT AS rows_after,
       sum(keys)::BIGINT AS keys_after, sum(channels)::BIGINT AS channels_after
FROM (
    SELECT op, count(*) AS old, 0 AS new, 0 AS keys, 0 AS channels FROM workorder_raw GROUP BY op
    UNION ALL
    SELECT op, 0, count(*), count(DISTINCT workorder_id), count(channel) FROM log GROUP BY op
)
GROUP BY op
