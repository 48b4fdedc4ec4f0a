kept AS (
    SELECT notes,
           coalesce(
               try(decode(encode(notes)[:32768])), try(decode(encode(notes)[:32767])),
               try(decode(encode(notes)[:32766])), try(decode(encode(notes)[:32765]))
           ) AS kept_notes
    FROM (SELECT DISTINCT notes FROM log WHERE strlen(notes) > 32768)
)
