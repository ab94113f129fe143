-- What one cycle does to every queued request.
WITH before AS (
  SELECT r.*, r.profile_status AS status_before, r.retry_count AS retry_before,
    coalesce(r.event_id IS NOT NULL AND EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = r.iden_no), false) AS hit
  FROM profile_requests r
), res AS (
  SELECT *, CASE WHEN hit THEN 'CREATION_SUCCESS' ELSE profile_status END AS st FROM before
)
SELECT iden_no, event_id, status_before, retry_before,
  st AS status_after,
  CASE WHEN st = 'CREATION_PENDING' AND retry_count < 5 THEN retry_count + 1 ELSE retry_count END AS retry_after,
  CASE WHEN hit THEN 'resolved'
       WHEN st = 'CREATION_PENDING' AND retry_count < 5 AND force_create = false THEN 'published_create'
       WHEN st = 'CREATION_PENDING' AND retry_count < 5 AND force_create = true THEN 'published_force_create'
       WHEN st = 'CREATION_PENDING' AND retry_count < 5 THEN 'rejected'
       WHEN st = 'CREATION_PENDING' AND retry_count = 5 AND EXISTS (
            SELECT 1 FROM dead_letters d WHERE d.iden_no = res.iden_no AND d.event_id = res.event_id) THEN 'already_recorded'
       WHEN st = 'CREATION_PENDING' AND retry_count = 5 THEN 'dead_lettered'
       ELSE 'untouched' END AS outcome
FROM res
