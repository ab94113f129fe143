-- Rows and messages still stored for each of six cycles, of which the last two are kept.
SELECT cycle::BIGINT AS cycle,
       CASE WHEN cycle > 4 THEN (SELECT count(*) FROM profile_requests) END AS queue_rows,
       CASE WHEN cycle > 4 THEN (
         SELECT count(*) FROM profile_requests r
         WHERE profile_status = 'CREATION_PENDING' AND retry_count + cycle - 1 < 5 AND force_create IS NOT NULL
           AND (event_id IS NULL OR NOT EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = r.iden_no))
       ) END AS messages
FROM generate_series(1, 6) AS cycles(cycle)
