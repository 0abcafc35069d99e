-- Pairs of unfit reasons given together on one counted 'NEP' evaluation.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), reasons AS (
  SELECT DISTINCT c.id, lower(u.unfitReason) AS attribute
  FROM counted c JOIN unfit_reasons u ON u.evaluationId = c.id WHERE c.diagnosis = 'NEP'
)
SELECT a.attribute AS attributeA, b.attribute AS attributeB, count(*) AS evaluations
FROM reasons a JOIN reasons b ON a.id = b.id AND a.attribute < b.attribute
GROUP BY ALL
