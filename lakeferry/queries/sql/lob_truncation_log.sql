WITH {{change_log}}, {{kept_notes}}
SELECT workorder_id, change_id, strlen(notes) AS original_bytes, strlen(kept_notes) AS kept_bytes,
       length(notes) - length(kept_notes) AS lost_chars, kept_notes
FROM log JOIN kept USING (notes)
