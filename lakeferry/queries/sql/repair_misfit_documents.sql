WITH {{misfits}}
SELECT response_id, column_name, entity, record_id, data_type AS declared_type, found_kind
FROM misfit_columns
JOIN responses USING (response_id)
JOIN (SELECT response_id, name AS column_name, kind AS found_kind FROM nodes WHERE is_top)
USING (response_id, column_name)
