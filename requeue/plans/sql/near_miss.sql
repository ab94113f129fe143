-- Queue identifiers matching a profile only after trim, NFC and upper-casing.
WITH q AS (
  SELECT iden_no, count(*) AS n_requests FROM profile_requests WHERE iden_no IS NOT NULL GROUP BY iden_no
), p AS (
  SELECT iden_no, upper(nfc_normalize(trim(iden_no))) AS norm FROM known_profiles WHERE iden_no IS NOT NULL
)
SELECT q.iden_no, q.n_requests,
       (SELECT count(*) FROM p WHERE p.norm = upper(nfc_normalize(trim(q.iden_no)))) AS n_profiles
FROM q
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.iden_no = q.iden_no)
  AND EXISTS (SELECT 1 FROM p WHERE p.norm = upper(nfc_normalize(trim(q.iden_no))))
