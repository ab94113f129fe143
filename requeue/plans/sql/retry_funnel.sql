-- Due rows after resolution by retry count and by what the cycle does with them.
WITH resolved AS (
  SELECT r.retry_count, r.force_create,
         CASE WHEN coalesce(r.event_id IS NOT NULL
                    AND EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = r.iden_no), false)
              THEN 'CREATION_SUCCESS' ELSE r.profile_status END AS profile_status
  FROM profile_requests r
)
SELECT retry_count,
       CASE WHEN retry_count = 5 THEN 'exhausted'
            WHEN force_create IS NULL THEN 'rejected'
            WHEN force_create THEN 'force_create'
            ELSE 'create' END AS action,
       count(*) AS n_rows
FROM resolved
WHERE profile_status = 'CREATION_PENDING' AND retry_count <= 5
GROUP BY ALL
