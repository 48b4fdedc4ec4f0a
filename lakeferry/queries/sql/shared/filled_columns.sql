members AS (
    SELECT nodes.*, column_name IS NOT NULL AS is_declared
    FROM nodes LEFT JOIN entity_columns AS declared
      ON declared.entity = nodes.entity AND column_name = name
    WHERE is_top AND kind <> 'null'
),
filled AS (
    SELECT response_id, received_at::DATE AS arrival_day,
           (count(*) FILTER (is_declared))::INTEGER AS filled_columns
    FROM delivered LEFT JOIN members USING (response_id)
    GROUP BY ALL
)
