-- Every (request, profile row) pair on an exactly equal identifier.
SELECT r.iden_no, r.event_id, r.profile_status, r.updated_at
FROM profile_requests r JOIN known_profiles k ON r.iden_no = k.iden_no
