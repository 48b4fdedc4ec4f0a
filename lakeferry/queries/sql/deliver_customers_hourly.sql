WITH {{misfits}}
SELECT response_id, texts['$.id'] AS id, texts['$.companyname'] AS companyname,
       texts['$.email'] AS email, texts['$.lastmodifieddate'] AS lastmodifieddate,
       texts['$.balance']::DOUBLE AS balance, texts['$.creditlimit']::DOUBLE AS creditlimit,
       texts['$.daysoverdue']::INTEGER AS daysoverdue, texts['$.isinactive']::BOOLEAN AS isinactive,
       CASE WHEN '$.subsidiary' IN texts THEN {
           links: list_transform(
               range(json_array_length(texts['$.subsidiary.links'])::BIGINT),
               lambda i: {
                   rel: texts['$.subsidiary.links[' || i || '].rel'],
                   href: texts['$.subsidiary.links[' || i || '].href']
               }
           ),
           id: texts['$.subsidiary.id'], refName: texts['$.subsidiary.refname']
       } END AS subsidiary,
       CASE WHEN '$.addressbook' IN texts THEN {
           links: list_transform(
               range(json_array_length(texts['$.addressbook.links'])::BIGINT),
               lambda i: {
                   rel: texts['$.addressbook.links[' || i || '].rel'],
                   href: texts['$.addressbook.links[' || i || '].href']
               }
           )
       } END AS addressbook,
       year, month, day, strftime(received_at, '%H') AS hour
FROM delivered
WHERE entity = 'customer'
