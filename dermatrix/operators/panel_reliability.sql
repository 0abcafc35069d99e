-- Krippendorff's alpha for nominal values, per thing judged.
WITH counted AS (
  SELECT e.imageId, e.dermId, max(e.id) AS id, arg_max(e.diagnosis, e.id) AS d0
  FROM evaluations e JOIN derms d ON d.id = e.dermId GROUP BY e.imageId, e.dermId
), ev AS (
  SELECT DISTINCT c.imageId, c.id, e.diagnosis FROM counted c JOIN evaluations e ON e.id = c.id
), marks AS (
  SELECT evaluationId, lower(name) AS attribute, bool_or(selected) AS selected FROM clinical_characteristics GROUP BY 1, 2
), ratings AS (
  SELECT 'unfit' AS question, NULL AS attribute, imageId, CAST(coalesce(diagnosis = 'NEP', false) AS VARCHAR) AS v FROM ev
  UNION ALL
  SELECT 'diagnosis', NULL, imageId, diagnosis FROM ev WHERE diagnosis <> 'NEP'
  UNION ALL
  SELECT 'characteristic', m.attribute, imageId, CAST(m.selected AS VARCHAR)
  FROM ev JOIN marks m ON m.evaluationId = ev.id WHERE diagnosis IS DISTINCT FROM 'NEP' AND m.selected IS NOT NULL
), usable AS (
  SELECT *, count(*) OVER (PARTITION BY question, attribute, imageId) AS m FROM ratings QUALIFY m >= 2
), cells AS (
  SELECT question, attribute, imageId, m, v, count(*) AS c FROM usable GROUP BY ALL
), totals AS (
  SELECT question, attribute, v, sum(c) AS n FROM cells GROUP BY ALL
), chance AS (
  SELECT question, attribute, sum(n) AS n, (sum(n) * sum(n) - sum(n * n))::DOUBLE / (sum(n) * (sum(n) - 1)) AS expected FROM totals GROUP BY ALL
), seen AS (
  SELECT question, attribute, count(DISTINCT imageId) AS images, sum(c * (m - c) / (m - 1)::DOUBLE) AS apart FROM cells GROUP BY ALL
)
SELECT s.question, s.attribute, s.images, CAST(c.n AS BIGINT) AS ratings, s.apart / c.n AS observed, c.expected,
       CASE WHEN c.expected > 0 THEN 1 - (s.apart / c.n) / c.expected END AS alpha
FROM seen s JOIN chance c ON c.question = s.question AND c.attribute IS NOT DISTINCT FROM s.attribute
