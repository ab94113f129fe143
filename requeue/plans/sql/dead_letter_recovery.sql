-- Per month (UTC+7) of a key's first dead letter: keys, and keys whose identifier now has a profile.
WITH keys AS (
  SELECT iden_no, event_id, min(created_at) AS first_at FROM dead_letters GROUP BY iden_no, event_id
)
SELECT strftime(CAST(first_at AS TIMESTAMP) + INTERVAL 7 HOUR, '%Y-%m') AS month,
       count(*) AS n_keys,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = keys.iden_no)) AS n_with_profile,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = keys.iden_no))) / count(*) AS share_with_profile
FROM keys GROUP BY 1
