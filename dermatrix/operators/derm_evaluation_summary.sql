-- Each registry row's activity, zeros for idle derms.
WITH ev AS (SELECT DISTINCT * FROM evaluations), stats AS (
  SELECT dermId, count(DISTINCT id) AS evaluations, count(DISTINCT imageId) AS images,
         count(DISTINCT id) FILTER (WHERE diagnosis = 'NEP') AS nep,
         min(createdAt) AS firstAt, max(createdAt) AS lastAt
  FROM ev GROUP BY dermId
)
SELECT d.id AS dermId, d.name, coalesce(s.evaluations, 0) AS evaluations, coalesce(s.images, 0) AS images,
       coalesce(s.nep, 0) AS nep,
       CASE WHEN coalesce(s.evaluations, 0) = 0 THEN NULL ELSE s.nep / s.evaluations END AS nepShare,
       s.firstAt, s.lastAt
FROM derms d LEFT JOIN stats s ON s.dermId = d.id
