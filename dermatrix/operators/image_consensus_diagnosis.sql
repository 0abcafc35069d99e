-- Per image: raters, NEPs, coded evaluations and the consensus code.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), coded AS (
  SELECT imageId, diagnosis, count(*) AS n FROM counted
  WHERE diagnosis IS NOT NULL AND diagnosis <> 'NEP' GROUP BY ALL
), best AS (
  SELECT imageId, diagnosis AS consensus, n AS support FROM coded
  QUALIFY row_number() OVER (PARTITION BY imageId ORDER BY n DESC, diagnosis) = 1
), totals AS (
  SELECT imageId, count(*) AS raters, count(*) FILTER (WHERE diagnosis = 'NEP') AS nep,
         count(*) FILTER (WHERE diagnosis IS NOT NULL AND diagnosis <> 'NEP') AS diagnosed
  FROM counted GROUP BY imageId
)
SELECT t.imageId, t.raters, t.nep, t.diagnosed, b.consensus, coalesce(b.support, 0) AS support,
       t.diagnosed >= 1 AND coalesce(b.support, 0) = t.diagnosed AS unanimous
FROM totals t LEFT JOIN best b ON b.imageId = t.imageId
