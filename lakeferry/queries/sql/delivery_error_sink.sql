WITH {{misfits}}
SELECT response_id, entity, error_type,
       printf('errors/%s/year=%s/month=%s/day=%s/%s/', entity, year, month, day, error_type)
           AS folder,
       url, body
FROM classified
WHERE error_type IS NOT NULL
