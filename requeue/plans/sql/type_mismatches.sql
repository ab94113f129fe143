-- Request/profile pairs whose identifier types disagree ignoring spaces and case.
SELECT r.iden_no, r.event_id, r.iden_type AS request_type, k.iden_type AS profile_type, k.profile_id
FROM profile_requests r JOIN known_profiles k ON r.iden_no = k.iden_no
WHERE r.iden_type IS NOT NULL AND k.iden_type IS NOT NULL
  AND upper(trim(r.iden_type)) <> upper(trim(k.iden_type))
