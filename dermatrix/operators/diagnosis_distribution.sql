-- Frequency of each diagnosis text over counted evaluations.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
)
SELECT diagnosis, count(*) AS evaluations, count(DISTINCT imageId) AS images, count(DISTINCT dermId) AS derms,
       count(*) / (SELECT count(*) FROM counted) AS share
FROM counted GROUP BY diagnosis
