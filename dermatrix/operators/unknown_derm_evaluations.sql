-- Evaluations of dermIds missing from the registry, by raw dermId.
SELECT e.dermId, count(DISTINCT e.id) AS evaluations, count(DISTINCT e.imageId) AS images,
       EXISTS (SELECT 1 FROM derms d WHERE d.id = lower(trim(e.dermId))) AS trimmedLowerMatch
FROM evaluations e
WHERE NOT EXISTS (SELECT 1 FROM derms d WHERE d.id = e.dermId)
GROUP BY e.dermId
