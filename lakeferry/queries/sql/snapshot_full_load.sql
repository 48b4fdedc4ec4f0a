WITH counts AS (
    SELECT 'region' AS table_name, to_json(c) AS filled
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM region) AS c
    UNION ALL SELECT 'nation', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM nation) AS c
    UNION ALL SELECT 'customer', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM customer) AS c
    UNION ALL SELECT 'supplier', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM supplier) AS c
    UNION ALL SELECT 'part', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM part) AS c
    UNION ALL SELECT 'orders', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM orders) AS c
    UNION ALL SELECT 'lineitem', to_json(c)
    FROM (SELECT count(*) AS updated, count(COLUMNS(*)) FROM lineitem) AS c
)
SELECT table_name, column_name, list_position(json_keys(filled), column_name) AS ordinal,
       (filled ->> 'updated')::BIGINT AS row_count,
       row_count - (filled ->> column_name)::BIGINT AS null_count
FROM counts, unnest(json_keys(filled)) AS names(column_name)
