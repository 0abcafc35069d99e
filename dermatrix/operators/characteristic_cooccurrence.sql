-- Pairs of characteristics both marked present on one counted evaluation.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), marks AS (
  SELECT evaluationId, lower(name) AS attribute, bool_or(selected) AS value
  FROM clinical_characteristics GROUP BY ALL
), counted_marks AS (
  SELECT c.*, m.attribute, m.value FROM counted c JOIN marks m ON m.evaluationId = c.id
  WHERE c.diagnosis IS DISTINCT FROM 'NEP'
), present AS (SELECT id, attribute FROM counted_marks WHERE value)
SELECT a.attribute AS attributeA, b.attribute AS attributeB, count(*) AS evaluations
FROM present a JOIN present b ON a.id = b.id AND a.attribute < b.attribute
GROUP BY ALL
