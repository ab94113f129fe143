-- Request keys queued more than once.
SELECT iden_no, event_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name, birth_date, profile_status, retry_count, force_create, updated_at FROM profile_requests r2
          WHERE r2.iden_no IS NOT DISTINCT FROM r.iden_no AND r2.event_id IS NOT DISTINCT FROM r.event_id)) AS n_distinct_rows,
       coalesce(string_agg(DISTINCT profile_status, '|' ORDER BY profile_status), '') AS statuses
FROM profile_requests r
GROUP BY iden_no, event_id
HAVING count(*) >= 2
