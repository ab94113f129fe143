-- The queue after every delivered request was taken in once.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iden_no, event_id ORDER BY arrived_at, arrival_id) AS place
  FROM request_arrivals
)
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name,
       birth_date, profile_status, retry_count, force_create, updated_at
FROM profile_requests
UNION ALL
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name,
       birth_date, 'CREATION_PENDING', 0, force_create, arrived_at
FROM ranked a
WHERE iden_no IS NULL OR event_id IS NULL
   OR (place = 1 AND NOT EXISTS (
        SELECT 1 FROM profile_requests q WHERE q.iden_no = a.iden_no AND q.event_id = a.event_id))
