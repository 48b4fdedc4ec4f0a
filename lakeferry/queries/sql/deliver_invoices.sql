WITH {{misfits}}
SELECT response_id, texts['$.id'] AS id, texts['$.tranid'] AS tranid,
       texts['$.trandate'] AS trandate, texts['$.duedate'] AS duedate,
       texts['$.lastmodifieddate'] AS lastmodifieddate, texts['$.memo'] AS memo,
       texts['$.total']::DOUBLE AS total, texts['$.amountremaining']::DOUBLE AS amountremaining,
       texts['$.exchangerate']::DOUBLE AS exchangerate,
       texts['$.tobeemailed']::BOOLEAN AS tobeemailed,
       CASE WHEN '$.status' IN texts
            THEN {id: texts['$.status.id'], refName: texts['$.status.refname']} END AS status,
       CASE WHEN '$.currency' IN texts THEN {
           links: list_transform(
               range(json_array_length(texts['$.currency.links'])::BIGINT),
               lambda i: texts['$.currency.links[' || i || ']']
           ),
           id: texts['$.currency.id'], refName: texts['$.currency.refname']
       } END AS currency,
       CASE WHEN '$.entity' IN texts THEN {
           links: list_transform(
               range(json_array_length(texts['$.entity.links'])::BIGINT),
               lambda i: {
                   rel: texts['$.entity.links[' || i || '].rel'],
                   href: texts['$.entity.links[' || i || '].href']
               }
           ),
           id: texts['$.entity.id'], refName: texts['$.entity.refname']
       } END AS entity,
       list_transform(
           range(json_array_length(texts['$.links'])::BIGINT),
           lambda i: {
               rel: texts['$.links[' || i || '].rel'], href: texts['$.links[' || i || '].href']
           }
       ) AS links,
       year, month, day
FROM delivered
WHERE delivered.entity = 'invoice'
