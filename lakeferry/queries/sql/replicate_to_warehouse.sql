WITH {{change_log}}
SELECT op, count(*) AS row_count, count(DISTINCT workorder_id) AS workorders,
       count(channel) AS with_channel,
       strftime(max(updated), '%Y-%m-%d %H:%M:%S.%f') AS last_updated
FROM log
GROUP BY op
