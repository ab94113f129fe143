-- The queue by status and retry count as stored.
SELECT profile_status, retry_count, count(*) AS n_rows,
       count(DISTINCT (iden_no, event_id)) AS n_keys,
       min(updated_at) AS oldest_update, max(updated_at) AS newest_update
FROM profile_requests
GROUP BY profile_status, retry_count
