-- Whole repeated rows per typed table.
WITH d AS (SELECT count(*) AS n FROM derms GROUP BY id, name, createdAt),
e AS (SELECT count(*) AS n FROM evaluations GROUP BY id, imageId, diagnosis, dermId, createdAt, loadedAt),
c AS (SELECT count(*) AS n FROM clinical_characteristics GROUP BY evaluationId, name, selected),
u AS (SELECT count(*) AS n FROM unfit_reasons GROUP BY evaluationId, unfitReason)
SELECT 'derms' AS tableName, coalesce(sum(n), 0) AS totalRows, count(*) AS distinctRows, coalesce(sum(n), 0) - count(*) AS surplusRows, count(*) FILTER (WHERE n > 1) AS repeatedGroups FROM d
UNION ALL SELECT 'evaluations', coalesce(sum(n), 0), count(*), coalesce(sum(n), 0) - count(*), count(*) FILTER (WHERE n > 1) FROM e
UNION ALL SELECT 'clinical_characteristics', coalesce(sum(n), 0), count(*), coalesce(sum(n), 0) - count(*), count(*) FILTER (WHERE n > 1) FROM c
UNION ALL SELECT 'unfit_reasons', coalesce(sum(n), 0), count(*), coalesce(sum(n), 0) - count(*), count(*) FILTER (WHERE n > 1) FROM u
