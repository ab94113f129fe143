-- Dead-letter keys whose identifier now has a profile.
SELECT d.iden_no, d.event_id, count(*) AS n_records, min(d.created_at) AS first_recorded,
       (SELECT count(*) FROM known_profiles k WHERE k.iden_no = d.iden_no) AS n_profiles
FROM dead_letters d
WHERE EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = d.iden_no)
GROUP BY d.iden_no, d.event_id
