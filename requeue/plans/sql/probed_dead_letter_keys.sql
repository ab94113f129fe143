-- Stored keys whose identifier and event id each occur among exhausted rows.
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
), ex AS (SELECT iden_no, event_id FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5)
SELECT DISTINCT d.iden_no, d.event_id FROM dead_letters d
WHERE d.iden_no IN (SELECT iden_no FROM ex WHERE iden_no IS NOT NULL)
  AND d.event_id IN (SELECT event_id FROM ex WHERE event_id IS NOT NULL)
