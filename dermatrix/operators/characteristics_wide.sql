-- One row per evaluationId with a cell per characteristic attribute, descending.
WITH v AS (
  SELECT evaluationId, lower(name) AS attribute, bool_or(selected) AS value FROM clinical_characteristics GROUP BY ALL
), names AS (
  SELECT attribute, row_number() OVER (ORDER BY attribute DESC) AS position FROM (SELECT DISTINCT attribute FROM v) t
)
SELECT e.evaluationId, list({'column': n.attribute, 'value': v.value} ORDER BY n.position) AS cells
FROM (SELECT DISTINCT evaluationId FROM v) e
CROSS JOIN names n
LEFT JOIN v ON v.evaluationId = e.evaluationId AND v.attribute = n.attribute
GROUP BY e.evaluationId
