-- Rows that no future cycle publishes, dead-letters or resolves by itself.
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
SELECT iden_no, event_id, profile_status, retry_count,
  CASE WHEN profile_status IS NULL THEN 'null_status'
       WHEN profile_status <> 'CREATION_PENDING' THEN 'unknown_status'
       WHEN retry_count IS NULL THEN 'null_retry'
       WHEN retry_count > 5 THEN 'over_limit' END AS reason
FROM resolved
WHERE coalesce(profile_status <> 'CREATION_SUCCESS', true)
  AND NOT coalesce(profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count <= 5, false)
