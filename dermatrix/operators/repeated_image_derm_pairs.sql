-- (imageId, dermId) pairs evaluated more than once, and the evaluation kept.
WITH ev AS (
  SELECT DISTINCT imageId, dermId, id, diagnosis FROM evaluations
), grouped AS (
  SELECT imageId, dermId, count(*) AS evaluations, max(id) AS keptId,
         list(id ORDER BY id) AS ids,
         count(DISTINCT diagnosis) + max(CASE WHEN diagnosis IS NULL THEN 1 ELSE 0 END) AS variants
  FROM ev GROUP BY imageId, dermId
)
SELECT imageId, dermId, evaluations, keptId,
       list_filter(ids, lambda x: x <> keptId) AS droppedIds,
       variants >= 2 AS diagnosesDiffer
FROM grouped WHERE evaluations >= 2
