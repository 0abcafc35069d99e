-- Per image, each derm's counted evaluation id and diagnosis side by side.
WITH ev AS (
  SELECT DISTINCT id, imageId, diagnosis, dermId FROM evaluations
), named AS (
  SELECT e.imageId, e.dermId, d.name AS derm, e.id, e.diagnosis
  FROM ev e JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), attrs AS (
  SELECT evaluationId, 'characteristic' AS kind, lower(name) AS attribute, bool_or(selected) AS value
  FROM clinical_characteristics GROUP BY 1, 2, 3
  UNION ALL
  SELECT evaluationId, 'unfit_reason', lower(unfitReason), true FROM unfit_reasons GROUP BY 1, 2, 3
), attached AS (
  SELECT n.*, a.kind, a.attribute, a.value
  FROM named n LEFT JOIN attrs a
    ON a.evaluationId = n.id
   AND a.kind = CASE WHEN n.diagnosis IS NOT DISTINCT FROM 'NEP' THEN 'unfit_reason' ELSE 'characteristic' END
), layout AS (
  SELECT dermId, derm, kind,
         row_number() OVER (ORDER BY dermId, CASE kind WHEN 'evaluationId' THEN 0 ELSE 1 END) AS position
  FROM (SELECT DISTINCT dermId, derm FROM named) d, (VALUES ('evaluationId'), ('diagnosis')) k(kind)
), cells AS (
  SELECT imageId, dermId, 'evaluationId' AS kind, CAST(id AS VARCHAR) AS value FROM named
  UNION ALL SELECT imageId, dermId, 'diagnosis', diagnosis FROM named
)
SELECT i.imageId AS ImageId,
       list({'column': l.derm || '_' || l.kind, 'value': c.value} ORDER BY l.position) AS cells
FROM (SELECT DISTINCT imageId FROM evaluations) i
CROSS JOIN layout l
LEFT JOIN cells c ON c.imageId = i.imageId AND c.dermId = l.dermId AND c.kind = l.kind
GROUP BY i.imageId
