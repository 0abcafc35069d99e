-- Each known derm's evaluations per UTC day of createdAt.
WITH ev AS (
  SELECT DISTINCT e.* FROM evaluations e JOIN derms d ON d.id = e.dermId WHERE e.createdAt IS NOT NULL
)
SELECT dermId, CAST(timezone('UTC', createdAt) AS DATE) AS day,
       count(DISTINCT id) AS evaluations, count(DISTINCT imageId) AS images,
       count(DISTINCT id) FILTER (WHERE diagnosis = 'NEP') AS nep
FROM ev GROUP BY ALL
