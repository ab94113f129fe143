-- Pending rows untouched for more than 180 days.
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
SELECT iden_no, event_id, retry_count, updated_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-23 05:00:00+00') - epoch_us(updated_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM resolved
WHERE profile_status = 'CREATION_PENDING' AND updated_at IS NOT NULL
  AND updated_at < TIMESTAMPTZ '2025-01-23 05:00:00+00' - INTERVAL 180 DAY
