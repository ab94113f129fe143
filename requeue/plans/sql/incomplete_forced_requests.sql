-- Forced retryable requests with blank personal fields.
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
), flagged AS (
  SELECT iden_no, event_id,
         concat_ws(',', CASE WHEN (iden_subtype IS NULL OR regexp_replace(iden_subtype, '^\s+|\s+$', '', 'g') = '') THEN 'iden_subtype' END, CASE WHEN (title IS NULL OR regexp_replace(title, '^\s+|\s+$', '', 'g') = '') THEN 'title' END, CASE WHEN (first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') THEN 'first_name' END, CASE WHEN (last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') THEN 'last_name' END, CASE WHEN (birth_date IS NULL OR regexp_replace(birth_date, '^\s+|\s+$', '', 'g') = '') THEN 'birth_date' END) AS missing_fields,
         CAST(CASE WHEN (iden_subtype IS NULL OR regexp_replace(iden_subtype, '^\s+|\s+$', '', 'g') = '') THEN 1 ELSE 0 END + CASE WHEN (title IS NULL OR regexp_replace(title, '^\s+|\s+$', '', 'g') = '') THEN 1 ELSE 0 END + CASE WHEN (first_name IS NULL OR regexp_replace(first_name, '^\s+|\s+$', '', 'g') = '') THEN 1 ELSE 0 END + CASE WHEN (last_name IS NULL OR regexp_replace(last_name, '^\s+|\s+$', '', 'g') = '') THEN 1 ELSE 0 END + CASE WHEN (birth_date IS NULL OR regexp_replace(birth_date, '^\s+|\s+$', '', 'g') = '') THEN 1 ELSE 0 END AS BIGINT) AS n_missing
  FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count < 5 AND force_create = true
)
SELECT * FROM flagged WHERE n_missing > 0
