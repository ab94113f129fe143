-- updated_at of every request as ISO-8601 text in UTC+7.
SELECT iden_no, event_id, updated_at,
       CASE WHEN updated_at IS NOT NULL THEN
         strftime(CAST(updated_at AS TIMESTAMP) + INTERVAL 7 HOUR, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(updated_at) % 1000000 <> 0
                 THEN '.' || lpad(CAST(((epoch_us(updated_at) % 1000000) + 1000000) % 1000000 AS VARCHAR), 6, '0')
                 ELSE '' END
         || '+07:00' END AS local_text
FROM profile_requests
