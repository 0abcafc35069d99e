-- Different diagnoses of one image, by pairs of derms.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), coded AS (
  SELECT * FROM counted WHERE diagnosis <> 'NEP' QUALIFY count(*) OVER (PARTITION BY imageId) > 1
), pairs AS (
  SELECT a.diagnosis AS diagnosisA, b.diagnosis AS diagnosisB, count(DISTINCT imageId) AS images, count(*) AS dermPairs
  FROM coded a JOIN coded b USING (imageId) WHERE a.diagnosis < b.diagnosis GROUP BY ALL
), single AS (
  SELECT diagnosis, count(DISTINCT imageId) AS n FROM coded GROUP BY ALL
)
SELECT diagnosisA, diagnosisB, images, dermPairs, a.n + b.n - images AS eitherImages,
       images / (a.n + b.n - images) AS confusion
FROM pairs JOIN single a ON a.diagnosis = diagnosisA JOIN single b ON b.diagnosis = diagnosisB
