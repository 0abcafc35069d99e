-- Characteristics on 'NEP' evaluations and reasons on diagnosed ones.
WITH children AS (
  SELECT 'characteristic' AS kind, evaluationId, lower(name) AS attribute FROM clinical_characteristics
  UNION ALL
  SELECT 'unfit_reason', evaluationId, lower(unfitReason) FROM unfit_reasons
), grouped AS (
  SELECT kind, evaluationId, attribute, count(*) AS rows FROM children GROUP BY ALL
), ev AS (
  SELECT DISTINCT id, diagnosis FROM evaluations
)
SELECT g.kind, g.evaluationId, g.attribute, ev.diagnosis, g.rows
FROM grouped g JOIN ev ON ev.id = g.evaluationId
WHERE (g.kind = 'characteristic' AND ev.diagnosis IS NOT DISTINCT FROM 'NEP')
   OR (g.kind = 'unfit_reason' AND ev.diagnosis IS DISTINCT FROM 'NEP')
