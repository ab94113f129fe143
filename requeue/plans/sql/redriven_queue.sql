-- The queue after dead-lettered keys without a profile got a fresh set of attempts.
WITH lost AS (
  SELECT * FROM dead_letters d
  WHERE iden_no IS NOT NULL AND event_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM known_profiles p WHERE p.iden_no = d.iden_no)
  QUALIFY row_number() OVER (
    PARTITION BY iden_no, event_id
    ORDER BY created_at DESC NULLS LAST, event_name DESC NULLS LAST, x_correlation_id DESC NULLS LAST,
             iden_type DESC NULLS LAST, iden_subtype DESC NULLS LAST, title DESC NULLS LAST,
             first_name DESC NULLS LAST, last_name DESC NULLS LAST, birth_date DESC NULLS LAST,
             force_create DESC NULLS LAST) = 1
), marked AS (
  SELECT q.*, l.iden_no IS NOT NULL AND q.profile_status = 'CREATION_PENDING' AND q.retry_count = 5 AS again
  FROM profile_requests q LEFT JOIN lost l ON q.iden_no = l.iden_no AND q.event_id = l.event_id
)
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name,
       birth_date, profile_status, CASE WHEN again THEN 0 ELSE retry_count END AS retry_count, force_create,
       CASE WHEN again THEN TIMESTAMPTZ '2025-01-23 05:00:00+00' ELSE updated_at END AS updated_at
FROM marked
UNION ALL
SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype, title, first_name, last_name,
       birth_date, 'CREATION_PENDING', 0, force_create, TIMESTAMPTZ '2025-01-23 05:00:00+00'
FROM lost l
WHERE NOT EXISTS (SELECT 1 FROM profile_requests q WHERE q.iden_no = l.iden_no AND q.event_id = l.event_id)
