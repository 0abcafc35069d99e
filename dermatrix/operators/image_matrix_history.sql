-- Evaluations for which no higher id of the same image and derm was loaded earlier or at the same time.
WITH ev AS (
  SELECT DISTINCT e.* FROM evaluations e JOIN derms d ON d.id = e.dermId
)
SELECT e.imageId, e.dermId, e.id AS evaluationId, e.diagnosis, e.loadedAt AS validFrom,
       min(h.loadedAt) AS validTo
FROM ev e LEFT JOIN ev h ON h.imageId = e.imageId AND h.dermId = e.dermId AND h.id > e.id
GROUP BY ALL
HAVING count(*) FILTER (WHERE h.loadedAt <= e.loadedAt) = 0
