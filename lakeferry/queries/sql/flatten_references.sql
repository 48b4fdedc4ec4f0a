WITH {{documents}}
SELECT document.entity, record_id, column_name, text AS ref_id,
       strings['$.' || column_name || '.refname'] AS ref_name,
       split(strings['$.' || column_name || '.links[0].href'], '/')[-2] AS target_entity
FROM current_documents AS document
JOIN nodes USING (response_id)
JOIN entity_columns AS declared
  ON declared.entity = nodes.entity AND path = '$.' || column_name || '.id'
WHERE contains(data_type, 'refName') AND kind IN ('string', 'boolean')
