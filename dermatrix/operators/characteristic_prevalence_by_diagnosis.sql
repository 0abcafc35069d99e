-- Per (diagnosis, attribute): marks present, absent, unknown.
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
)
SELECT diagnosis, attribute,
       count(*) FILTER (WHERE value) AS present, count(*) FILTER (WHERE NOT value) AS absent,
       count(*) FILTER (WHERE value IS NULL) AS unknown,
       CASE WHEN count(value) = 0 THEN NULL ELSE count(*) FILTER (WHERE value) / count(value) END AS presentShare
FROM counted_marks WHERE diagnosis IS NOT NULL GROUP BY diagnosis, attribute
