-- What one cycle did, as seven outcome counts.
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
), dl_rows AS (
  SELECT iden_no, event_id, event_name, x_correlation_id, iden_type, iden_subtype,
         title, first_name, last_name, birth_date,
         'CREATION_FAILED' AS profile_status, CAST(5 AS BIGINT) AS max_retry_count,
         force_create, TIMESTAMPTZ '2025-01-23 05:00:00+00' AS created_at, TIMESTAMPTZ '2025-01-23 05:00:00+00' AS updated_at
  FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5
), new_dl AS (
  SELECT * FROM dl_rows n
  WHERE NOT EXISTS (SELECT 1 FROM dead_letters d WHERE d.iden_no = n.iden_no AND d.event_id = n.event_id)
)
SELECT * FROM (VALUES
  ('resolved', (SELECT count(*) FROM resolved WHERE hit)),
  ('published', (SELECT count(*) FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count < 5 AND force_create IS NOT NULL)),
  ('publish_failed', 0),
  ('rejected', (SELECT count(*) FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count < 5 AND force_create IS NULL)),
  ('exhausted', (SELECT count(*) FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5)),
  ('dead_lettered', (SELECT count(*) FROM new_dl)),
  ('already_recorded', (SELECT count(*) FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count = 5) - (SELECT count(*) FROM new_dl))
) AS t(outcome, n)
