-- Images evaluated by fewer than all active derms.
WITH known AS (
  SELECT DISTINCT e.imageId, e.dermId FROM evaluations e JOIN derms d ON d.id = e.dermId
), active AS (
  SELECT count(DISTINCT dermId) AS n FROM known
), per_image AS (
  SELECT e.imageId, count(DISTINCT k.dermId) AS evaluators
  FROM (SELECT DISTINCT imageId FROM evaluations) e LEFT JOIN known k ON k.imageId = e.imageId
  GROUP BY e.imageId
)
SELECT imageId, evaluators, (SELECT n FROM active) - evaluators AS missing
FROM per_image WHERE evaluators < (SELECT n FROM active)
