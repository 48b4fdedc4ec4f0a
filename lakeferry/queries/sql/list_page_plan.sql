WITH {{runs}}
SELECT run_id, page_offset::INTEGER AS page_offset, entity,
       least(1000, total - page_offset)::INTEGER AS expected_items, len(ids)::INTEGER AS found_items,
       CASE WHEN NOT requested THEN 'unrequested' WHEN ids IS NULL THEN 'failed'
            WHEN found_items <> expected_items THEN 'drifted' ELSE 'ok' END AS page_state
FROM planned_pages
