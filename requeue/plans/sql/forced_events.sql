-- Flattened profile.force_create events of one cycle.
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
SELECT coalesce(event_id, 'None') AS event_id, 'profile.force_create' AS event_name,
       '2025-01-23T12:00:00+07:00' AS event_timestamp, coalesce(x_correlation_id, 'None') AS x_correlation_id,
       iden_no AS profile_value, iden_type AS profile_type, iden_subtype AS profile_subtype,
       title, first_name, last_name, birth_date
FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count < 5 AND force_create = true
