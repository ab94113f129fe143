-- The 20 identifiers with the most due rows.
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
), c AS (
  SELECT iden_no, count(*) AS due_rows, count(*) FILTER (WHERE retry_count = 5) AS exhausted_rows
  FROM resolved WHERE profile_status = 'CREATION_PENDING' AND retry_count IS NOT NULL AND retry_count <= 5 AND iden_no IS NOT NULL GROUP BY iden_no
)
SELECT CAST(row_number() OVER (ORDER BY due_rows DESC, iden_no ASC) AS BIGINT) AS rank, iden_no, due_rows, exhausted_rows
FROM c ORDER BY due_rows DESC, iden_no ASC LIMIT 20
