-- Dead letters per month of created_at in UTC+7 and originating event.
SELECT month, event_name, count(*) AS n_rows,
       count(DISTINCT (iden_no, event_id)) AS n_keys
FROM (SELECT *, strftime(CAST(created_at AS TIMESTAMP) + INTERVAL 7 HOUR, '%Y-%m') AS month FROM dead_letters)
GROUP BY month, event_name
