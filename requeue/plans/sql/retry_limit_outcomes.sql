-- The fate of every delivered request under retry limits of 1 to 12, by counting the cycles that found it pending.
WITH clocks AS (
  SELECT unnest(generate_series(TIMESTAMP '2023-01-23 05:00', TIMESTAMP '2025-01-23 05:00', INTERVAL 1 MONTH))::TIMESTAMP AS clock
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iden_no, event_id ORDER BY arrived_at, arrival_id) AS place
  FROM request_arrivals
), queued AS (
  SELECT r.event_id, r.force_create, r.arrived_at::TIMESTAMP AS arrived_at, p.created_at::TIMESTAMP AS created_at
  FROM ranked r LEFT JOIN (SELECT iden_no, min(created_at) AS created_at FROM known_profiles GROUP BY iden_no) p
    ON p.iden_no = r.iden_no AND r.event_id IS NOT NULL
  WHERE (place = 1 OR r.iden_no IS NULL OR r.event_id IS NULL) AND r.arrived_at::TIMESTAMP <= (SELECT max(clock) FROM clocks)
), fates AS (
  SELECT force_create IS NOT NULL AS sends, coalesce(created_at <= TIMESTAMP '2025-01-23 05:00', false) AS resolves,
         (SELECT count(*) FROM clocks WHERE clock >= arrived_at AND (created_at IS NULL OR clock < created_at)) AS waited
  FROM queued
)
SELECT m AS max_retries,
       coalesce(sum(least(waited, m)) FILTER (WHERE sends), 0)::BIGINT AS messages,
       count(*) FILTER (WHERE resolves AND waited <= m) AS in_time,
       count(*) FILTER (WHERE waited > m) AS exhausted,
       count(*) FILTER (WHERE resolves AND waited > m) AS recovered,
       count(*) FILTER (WHERE NOT resolves AND waited <= m) AS waiting
FROM fates, generate_series(1, 12) AS limits(m)
GROUP BY m
