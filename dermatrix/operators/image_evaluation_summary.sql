-- Per image: evaluations, derms, NEPs, null diagnoses, first made and last loaded.
WITH ev AS (SELECT DISTINCT * FROM evaluations)
SELECT imageId, count(DISTINCT id) AS evaluations, count(DISTINCT dermId) AS dermIds,
       count(*) FILTER (WHERE diagnosis = 'NEP') AS nep,
       count(*) FILTER (WHERE diagnosis IS NULL) AS nullDiagnoses,
       min(createdAt) AS firstCreatedAt, max(loadedAt) AS lastLoadedAt
FROM ev GROUP BY imageId
