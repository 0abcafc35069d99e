-- Per derm pair and attribute: images both marked, and how often they agreed.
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
), known AS (SELECT * FROM counted_marks WHERE value IS NOT NULL)
SELECT a.dermId AS dermA, b.dermId AS dermB, a.attribute, count(*) AS images,
       count(*) FILTER (WHERE a.value = b.value) AS agreed,
       count(*) FILTER (WHERE a.value = b.value) / count(*) AS agreement
FROM known a JOIN known b ON a.imageId = b.imageId AND a.attribute = b.attribute AND a.dermId < b.dermId
GROUP BY ALL
