-- Unfit captures by device and body site.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), placed AS (
  SELECT c.id, c.imageId, c.diagnosis, i.device, nullif(trim(lower(i.bodySite)), '') AS bodySite
  FROM counted c LEFT JOIN images i USING (imageId)
), reasons AS (
  SELECT device, bodySite, lower(unfitReason) AS reason, count(DISTINCT id) AS evaluations
  FROM placed JOIN unfit_reasons ON evaluationId = id WHERE diagnosis = 'NEP' GROUP BY ALL
), lists AS (
  SELECT device, bodySite, list({'reason': reason, 'evaluations': evaluations} ORDER BY evaluations DESC, reason) AS reasons
  FROM reasons GROUP BY ALL
), totals AS (
  SELECT device, bodySite, count(DISTINCT imageId) AS images, count(*) AS evaluations,
         count(*) FILTER (WHERE diagnosis = 'NEP') AS nep
  FROM placed GROUP BY ALL
)
SELECT t.*, nep / evaluations AS nepShare, coalesce(reasons, []) AS reasons
FROM totals t LEFT JOIN lists l
  ON l.device IS NOT DISTINCT FROM t.device AND l.bodySite IS NOT DISTINCT FROM t.bodySite
