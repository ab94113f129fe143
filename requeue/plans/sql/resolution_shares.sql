-- Per identifier type: rows, rows resolving, rows successful after resolution.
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
SELECT iden_type, count(*) AS n_rows, count(*) FILTER (WHERE hit) AS n_resolved,
       count(*) FILTER (WHERE profile_status = 'CREATION_SUCCESS') AS n_success_after,
       (count(*) FILTER (WHERE hit)) / count(*) AS share_resolved
FROM resolved GROUP BY iden_type
