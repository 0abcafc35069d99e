-- Registered images without a diagnosis at the end of 15 June 2026 (UTC).
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations WHERE loadedAt < TIMESTAMPTZ '2026-06-16 00:00:00+00') e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
)
SELECT i.imageId, i.bodySite, i.device, i.uploadedAt, count(c.id) AS evaluations,
       count(*) FILTER (WHERE c.diagnosis = 'NEP') AS nep,
       date_diff('day', CAST(timezone('UTC', i.uploadedAt) AS DATE), DATE '2026-06-15') AS daysWaiting
FROM images i LEFT JOIN counted c ON c.imageId = i.imageId
WHERE i.uploadedAt IS NULL OR i.uploadedAt < TIMESTAMPTZ '2026-06-16 00:00:00+00'
GROUP BY i.imageId, i.bodySite, i.device, i.uploadedAt
HAVING count(*) FILTER (WHERE c.diagnosis <> 'NEP') = 0
