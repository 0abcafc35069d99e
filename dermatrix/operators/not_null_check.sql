-- Null counts of every column the records declare non-null.
SELECT 'derms' AS tableName, 'id' AS columnName, count(*) AS totalRows, count(*) - count(id) AS nullRows, count(*) = count(id) AS passed FROM derms
UNION ALL SELECT 'derms', 'name', count(*), count(*) - count(name), count(*) = count(name) FROM derms
UNION ALL SELECT 'evaluations', 'id', count(*), count(*) - count(id), count(*) = count(id) FROM evaluations
UNION ALL SELECT 'evaluations', 'imageId', count(*), count(*) - count(imageId), count(*) = count(imageId) FROM evaluations
UNION ALL SELECT 'evaluations', 'dermId', count(*), count(*) - count(dermId), count(*) = count(dermId) FROM evaluations
UNION ALL SELECT 'clinical_characteristics', 'evaluationId', count(*), count(*) - count(evaluationId), count(*) = count(evaluationId) FROM clinical_characteristics
UNION ALL SELECT 'clinical_characteristics', 'name', count(*), count(*) - count(name), count(*) = count(name) FROM clinical_characteristics
UNION ALL SELECT 'unfit_reasons', 'evaluationId', count(*), count(*) - count(evaluationId), count(*) = count(evaluationId) FROM unfit_reasons
UNION ALL SELECT 'unfit_reasons', 'unfitReason', count(*), count(*) - count(unfitReason), count(*) = count(unfitReason) FROM unfit_reasons
