-- Per (derm, reason) on counted 'NEP' evaluations.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), nep AS (
  SELECT * FROM counted WHERE diagnosis = 'NEP'
), reasons AS (
  SELECT DISTINCT evaluationId, lower(unfitReason) AS attribute FROM unfit_reasons
), totals AS (
  SELECT dermId, count(*) AS nepEvaluations FROM nep GROUP BY dermId
)
SELECT n.dermId, r.attribute, count(*) AS evaluations, t.nepEvaluations, count(*) / t.nepEvaluations AS share
FROM nep n JOIN reasons r ON r.evaluationId = n.id JOIN totals t ON t.dermId = n.dermId
GROUP BY n.dermId, r.attribute, t.nepEvaluations
