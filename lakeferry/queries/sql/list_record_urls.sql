WITH {{runs}}
SELECT run_id, page_offset, item_no::INTEGER AS item_no,
       'https://erp.example/record/v1/' || entity || '/' || id AS url,
       row_number() OVER (PARTITION BY run_id, url ORDER BY page_offset, item_no) > 1 AS is_repeat
FROM (
    SELECT run_id, page_offset, entity, generate_subscripts(ids, 1) AS item_no, unnest(ids) AS id
    FROM list_pages WHERE page_offset >= 0
)
WHERE id IS NOT NULL
