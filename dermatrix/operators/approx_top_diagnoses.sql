-- The ten most frequent diagnosis texts (exact counts).
WITH counts AS (
  SELECT diagnosis, count(*) AS evaluations
  FROM (SELECT DISTINCT id, diagnosis FROM evaluations) e
  WHERE diagnosis IS NOT NULL GROUP BY diagnosis
)
SELECT CAST(row_number() OVER (ORDER BY evaluations DESC, diagnosis) AS INTEGER) AS rank, diagnosis, evaluations
FROM counts ORDER BY evaluations DESC, diagnosis LIMIT 10
