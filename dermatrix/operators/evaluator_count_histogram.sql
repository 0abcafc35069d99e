-- Images by the number of distinct known derms who evaluated them.
WITH per_image AS (
  SELECT e.imageId, count(DISTINCT d.id) AS k
  FROM evaluations e LEFT JOIN derms d ON d.id = e.dermId
  GROUP BY e.imageId
)
SELECT k AS derms, count(*) AS images FROM per_image GROUP BY k
