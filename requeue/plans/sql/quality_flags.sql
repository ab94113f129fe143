-- Data-quality flags on every queued request.
SELECT iden_no, event_id,
  (iden_no IS NULL OR event_id IS NULL) AS null_key,
  coalesce(iden_no IS NOT NULL AND regexp_replace(iden_no, '^\s+|\s+$', '', 'g') <> iden_no, false) AS padded_iden,
  coalesce(profile_status IS NULL OR profile_status NOT IN ('CREATION_PENDING', 'CREATION_SUCCESS'), true) AS bad_status,
  coalesce(retry_count IS NULL OR retry_count < 0 OR retry_count > 5, true) AS bad_retry,
  force_create IS NULL AS null_force,
  coalesce(birth_date IS NOT NULL AND NOT coalesce(
      regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL
      AND year(try_strptime(birth_date, '%Y-%m-%d')) BETWEEN 1900 AND 2030, false), false) AS bad_birth_date,
  coalesce(iden_no IS NOT NULL AND event_id IS NOT NULL AND
    (SELECT count(*) FROM profile_requests r2 WHERE r2.iden_no = r.iden_no AND r2.event_id = r.event_id) >= 2, false) AS repeated_key
FROM profile_requests r
