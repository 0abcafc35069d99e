-- Per (derm, attribute): marks by value, own rate and the rate of all other derms.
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
), per AS (
  SELECT dermId, attribute, count(*) FILTER (WHERE value) AS present, count(*) FILTER (WHERE NOT value) AS absent,
         count(*) FILTER (WHERE value IS NULL) AS unknown
  FROM counted_marks GROUP BY ALL
), tot AS (
  SELECT attribute, sum(present) AS ap, sum(absent) AS aa FROM per GROUP BY attribute
)
SELECT p.dermId, p.attribute, p.present, p.absent, p.unknown,
       CASE WHEN p.present + p.absent = 0 THEN NULL ELSE p.present / (p.present + p.absent) END AS rate,
       CASE WHEN (t.ap - p.present) + (t.aa - p.absent) = 0 THEN NULL
            ELSE (t.ap - p.present) / ((t.ap - p.present) + (t.aa - p.absent)) END AS peerRate
FROM per p JOIN tot t ON t.attribute = p.attribute
