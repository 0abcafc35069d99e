-- 'NEP' evaluations with their distinct lower-cased reasons.
WITH ev AS (
  SELECT DISTINCT id, imageId, dermId FROM evaluations WHERE diagnosis = 'NEP'
), reasons AS (
  SELECT DISTINCT evaluationId, lower(unfitReason) AS attribute FROM unfit_reasons
)
SELECT ev.id, ev.imageId, ev.dermId, r.attribute
FROM ev LEFT JOIN reasons r ON r.evaluationId = ev.id
