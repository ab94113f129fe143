-- Identifiers holding at least 1% of the queue's rows, and whether the default
-- settings salt them (the all-zero placeholder is the one listed hot identifier).
WITH counts AS (
  SELECT iden_no, count(*) AS queued_rows
  FROM profile_requests
  WHERE iden_no IS NOT NULL
  GROUP BY iden_no
), total AS (
  SELECT count(*) AS n FROM profile_requests
)
SELECT iden_no,
       queued_rows,
       queued_rows / CAST(n AS DOUBLE) AS share,
       iden_no IN ('0000000000000') AS salted
FROM counts, total
WHERE queued_rows >= 0.01 * n
