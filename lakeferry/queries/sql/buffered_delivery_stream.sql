WITH {{misfits}}
SELECT response_id, texts['$.id'] AS id, texts['$.tranid'] AS tranid,
       texts['$.trandate'] AS trandate, texts['$.payment']::DOUBLE AS payment,
       texts['$.unapplied']::DOUBLE AS unapplied, texts['$.cleared']::BOOLEAN AS cleared,
       CASE WHEN '$.undepfunds' IN texts THEN {
           id: texts['$.undepfunds.id']::BOOLEAN, refName: texts['$.undepfunds.refname']
       } END AS undepfunds,
       texts['$.customer.id'] AS customer_id, year, month, day
FROM delivered
WHERE entity = 'customerpayment'
