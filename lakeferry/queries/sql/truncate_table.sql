SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal, 'string' AS data_type,
       (SELECT count(*) FROM workorder_raw) AS rows_before, 0::BIGINT AS rows_after
FROM (DESCRIBE workorder_raw)
