list_pages AS (
    SELECT DISTINCT run_id, page_offset, entity, run_date, fullload,
           CASE WHEN json_type(page, '$.totalResults') LIKE '%BIGINT'
                THEN (page ->> '$.totalResults')::BIGINT END AS total,
           CASE WHEN json_type(page, '$.items') = 'ARRAY'
                THEN [item ->> '$.id' FOR item IN json_extract(page, '$.items[*]')] END AS ids
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS page FROM api_pages)
),
planned_pages AS (
    SELECT planned.*, answer.ids, answer.run_id IS NOT NULL AS requested
    FROM (
        SELECT run_id, entity, total, unnest(range(0, total, 1000)) AS page_offset
        FROM list_pages WHERE list_pages.page_offset = -1
    ) AS planned
    LEFT JOIN list_pages AS answer
      ON answer.run_id = planned.run_id AND answer.page_offset = planned.page_offset
),
runs AS (
    SELECT run_id, entity, run_date, fullload IS NOT DISTINCT FROM '1' AS is_full,
           total IS NOT NULL
               AND run_id NOT IN (SELECT run_id FROM planned_pages WHERE ids IS NULL) AS complete
    FROM list_pages WHERE page_offset = -1
),
listed AS (
    SELECT DISTINCT runs.*, record_id
    FROM runs JOIN (SELECT run_id, unnest(ids) AS record_id FROM planned_pages) USING (run_id)
    WHERE complete AND record_id IS NOT NULL
)
