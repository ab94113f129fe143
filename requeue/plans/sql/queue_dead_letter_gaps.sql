-- Exhausted keys not stored yet, and stored keys with no queue row.
WITH resolved AS (
  SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
         title, first_name, last_name, birth_date,
         CASE WHEN hit THEN 'CREATION_SUCCESS' ELSE profile_status END AS profile_status,
         retry_count, force_create,
         CASE WHEN hit THEN TIMESTAMPTZ '2025-01-23 12:00:00+00' ELSE updated_at END AS updated_at,
         hit
  FROM (
    SELECT r.*,
           coalesce(r.event_id IS NOT NULL
                    AND EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = r.iden_no), false) AS hit
    FROM profile_requests r
  )
)
SELECT DISTINCT iden_no, event_id, 'unrecorded' AS kind FROM resolved e
WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5 AND NOT EXISTS (SELECT 1 FROM dead_letters d WHERE d.iden_no = e.iden_no AND d.event_id = e.event_id)
UNION
SELECT DISTINCT iden_no, event_id, 'orphan' AS kind FROM dead_letters d
WHERE NOT EXISTS (SELECT 1 FROM profile_requests r WHERE r.iden_no = d.iden_no AND r.event_id = d.event_id)
