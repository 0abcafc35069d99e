-- Per derm pair: shared images, both coded, agreed, both NEP.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
)
SELECT a.dermId AS dermA, b.dermId AS dermB, count(*) AS sharedImages,
       count(*) FILTER (WHERE a.diagnosis IS NOT NULL AND a.diagnosis <> 'NEP' AND b.diagnosis IS NOT NULL AND b.diagnosis <> 'NEP') AS bothDiagnosed,
       count(*) FILTER (WHERE a.diagnosis IS NOT NULL AND a.diagnosis <> 'NEP' AND a.diagnosis = b.diagnosis) AS agreed,
       CASE WHEN bothDiagnosed = 0 THEN NULL ELSE agreed / bothDiagnosed END AS agreement,
       count(*) FILTER (WHERE a.diagnosis = 'NEP' AND b.diagnosis = 'NEP') AS bothNep
FROM counted a JOIN counted b ON a.imageId = b.imageId AND a.dermId < b.dermId
GROUP BY a.dermId, b.dermId
