-- Column prefixes derived from derm names.
SELECT id AS dermId, name,
       name || '_evaluationId' AS evaluationIdColumn,
       name || '_diagnosis' AS diagnosisColumn,
       coalesce(regexp_matches(name, '[^A-Za-z0-9_]'), false) AS needsQuoting
FROM derms
