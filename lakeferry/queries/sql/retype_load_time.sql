SELECT * REPLACE (
    try_cast(regexp_extract(
        loaded_at,
        '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
        1
    ) AS TIMESTAMP) AS loaded_at
)
FROM workorder_raw
