-- Event ids queued with two or more distinct identifiers.
SELECT event_id, count(DISTINCT iden_no) AS n_identifiers, count(*) AS n_rows
FROM profile_requests WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT iden_no) >= 2
