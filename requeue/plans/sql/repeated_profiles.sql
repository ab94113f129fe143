-- Identifiers with two or more profile rows.
SELECT iden_no, count(*) AS n_profiles, min(created_at) AS first_created, max(created_at) AS last_created
FROM known_profiles WHERE iden_no IS NOT NULL
GROUP BY iden_no HAVING count(*) >= 2
