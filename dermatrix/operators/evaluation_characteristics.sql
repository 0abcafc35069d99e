-- Diagnosed evaluations with their distinct characteristic marks.
WITH ev AS (
  SELECT DISTINCT id, imageId, dermId, diagnosis FROM evaluations WHERE diagnosis IS DISTINCT FROM 'NEP'
), marks AS (
  SELECT DISTINCT evaluationId, lower(name) AS attribute, selected FROM clinical_characteristics
)
SELECT ev.id, ev.imageId, ev.dermId, ev.diagnosis, m.attribute, m.selected
FROM ev LEFT JOIN marks m ON m.evaluationId = ev.id
