-- Per derm and diagnosis: how often given, and how often expected from colleagues' readings of the same images.
WITH counted AS (
  SELECT e.imageId, e.dermId, e.diagnosis
  FROM (SELECT DISTINCT * FROM evaluations) e JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), shared AS (
  SELECT *, count(*) OVER (PARTITION BY imageId) AS readers
  FROM counted WHERE diagnosis IS NOT NULL
  QUALIFY readers > 1
), expected AS (
  SELECT a.dermId, b.diagnosis, sum(1 / (a.readers - 1)) AS expected
  FROM shared a JOIN shared b ON b.imageId = a.imageId AND b.dermId <> a.dermId
  GROUP BY a.dermId, b.diagnosis
), given AS (
  SELECT dermId, diagnosis, count(*) AS given FROM shared GROUP BY dermId, diagnosis
), images AS (
  SELECT dermId, count(*) AS images FROM shared GROUP BY dermId
)
SELECT dermId, diagnosis, images, coalesce(expected, 0) AS expected, coalesce(given, 0) AS given,
       coalesce(given, 0) / expected AS ratio
FROM (expected FULL JOIN given USING (dermId, diagnosis)) JOIN images USING (dermId)
