-- Child rows whose evaluationId matches no evaluation.
WITH children AS (
  SELECT 'characteristic' AS kind, evaluationId FROM clinical_characteristics
  UNION ALL
  SELECT 'unfit_reason', evaluationId FROM unfit_reasons
)
SELECT kind, evaluationId, count(*) AS rows
FROM children c
WHERE NOT EXISTS (SELECT 1 FROM evaluations e WHERE e.id = c.evaluationId)
GROUP BY kind, evaluationId
