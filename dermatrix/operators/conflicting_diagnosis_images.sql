-- Images whose counted coded evaluations disagree.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
)
SELECT imageId, list_sort(list(DISTINCT diagnosis)) AS diagnoses, list_sort(list(DISTINCT dermId)) AS derms
FROM counted WHERE diagnosis IS NOT NULL AND diagnosis <> 'NEP'
GROUP BY imageId HAVING count(DISTINCT diagnosis) >= 2
