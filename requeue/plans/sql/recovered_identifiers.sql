-- Requests under the placeholder identifier, with the identifiers of the same person's other requests.
WITH split AS (
  SELECT *, regexp_matches(birth_date, '^\d{4}-\d{2}-\d{2}$') AS iso,
         regexp_matches(birth_date, '^\d{2}/\d{2}/\d{4}$') AS slashed
  FROM profile_requests
), parts AS (
  SELECT *, CASE WHEN iso THEN substr(birth_date, 1, 4)::INT WHEN slashed THEN substr(birth_date, 7, 4)::INT END AS y,
         CASE WHEN iso THEN substr(birth_date, 6, 2) WHEN slashed THEN substr(birth_date, 4, 2) END AS m,
         CASE WHEN iso THEN substr(birth_date, 9, 2) WHEN slashed THEN substr(birth_date, 1, 2) END AS d
  FROM split
), people AS (
  SELECT iden_no, event_id,
         nullif(upper(nfc_normalize(trim(first_name))), '') AS first,
         nullif(upper(nfc_normalize(trim(last_name))), '') AS last,
         try_cast(printf('%04d-%s-%s', CASE WHEN y >= 2400 THEN y - 543 ELSE y END, m, d) AS DATE) AS born,
         nullif(nullif(upper(nfc_normalize(trim(iden_no))), ''), '0000000000000') AS candidate
  FROM parts
), found AS (
  SELECT first, last, born, count(DISTINCT candidate) AS n, min(candidate) AS sole
  FROM people WHERE first IS NOT NULL AND last IS NOT NULL AND born IS NOT NULL GROUP BY ALL
)
SELECT event_id, coalesce(n, 0) AS n_identifiers, CASE WHEN n = 1 THEN sole END AS iden_no,
       n IS NOT NULL AND n = 1 AND EXISTS (SELECT 1 FROM known_profiles k WHERE k.iden_no = sole) AS has_profile
FROM people LEFT JOIN found USING (first, last, born)
WHERE people.iden_no = '0000000000000'
