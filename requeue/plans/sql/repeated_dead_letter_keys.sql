-- Dead-letter keys stored more than once.
SELECT iden_no, event_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name, birth_date, profile_status, max_retry_count, force_create, created_at, updated_at FROM dead_letters d2
          WHERE d2.iden_no IS NOT DISTINCT FROM d.iden_no AND d2.event_id IS NOT DISTINCT FROM d.event_id)) AS n_distinct_rows,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM dead_letters d
GROUP BY iden_no, event_id
HAVING count(*) >= 2
