-- Request keys matched by more than one (request row, profile row) source pair.
SELECT r.iden_no, r.event_id, count(*) AS n
FROM profile_requests r JOIN known_profiles k ON r.iden_no = k.iden_no
WHERE r.event_id IS NOT NULL
GROUP BY r.iden_no, r.event_id
HAVING count(*) > 1
