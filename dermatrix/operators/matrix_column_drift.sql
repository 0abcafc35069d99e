-- Each day's columns, from the highest ids loaded until then, compared with the day before.
WITH ev AS (
  SELECT DISTINCT e.id, e.imageId, e.dermId, d.name AS derm, e.diagnosis,
         CAST(timezone('UTC', e.loadedAt) AS DATE) AS loaded
  FROM evaluations e JOIN derms d ON d.id = e.dermId
), days AS (
  SELECT DISTINCT loaded AS day FROM ev
), shown AS (
  SELECT day, imageId, dermId, derm, max(id) AS id FROM days JOIN ev ON loaded <= day GROUP BY ALL
), attrs AS (
  SELECT DISTINCT evaluationId, 'characteristic' AS kind, lower(name) AS attribute FROM clinical_characteristics
  UNION ALL SELECT DISTINCT evaluationId, 'unfit_reason', lower(unfitReason) FROM unfit_reasons
), branch AS (
  SELECT e.id, a.kind, a.attribute FROM ev e JOIN attrs a ON a.evaluationId = e.id
   AND a.kind = CASE WHEN e.diagnosis IS NOT DISTINCT FROM 'NEP' THEN 'unfit_reason' ELSE 'characteristic' END
), used AS (
  SELECT DISTINCT day, dermId, derm, kind, attribute FROM shown JOIN branch USING (id)
  UNION ALL SELECT DISTINCT day, dermId, derm, unnest(['evaluationId', 'diagnosis']), NULL FROM shown
), numbered AS (
  SELECT day, row_number() OVER (ORDER BY day) AS k FROM days
), present AS (
  SELECT k, dermId, derm, kind, attribute FROM used JOIN numbered USING (day)
), changes AS (
  SELECT k, 'appeared' AS change, dermId, derm, kind, attribute FROM present p
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.k = p.k - 1 AND q.dermId = p.dermId AND q.kind = p.kind
                    AND q.attribute IS NOT DISTINCT FROM p.attribute)
  UNION ALL
  SELECT k + 1, 'disappeared', dermId, derm, kind, attribute FROM present p
  WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.k = p.k + 1 AND q.dermId = p.dermId AND q.kind = p.kind
                    AND q.attribute IS NOT DISTINCT FROM p.attribute)
)
SELECT day, change, derm || '_' || coalesce(attribute, kind) AS columnName, dermId, kind, attribute
FROM changes JOIN numbered USING (k)
