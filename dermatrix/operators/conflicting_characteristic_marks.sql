-- Evaluations marking one characteristic both true and false.
SELECT evaluationId, lower(name) AS attribute,
       count(*) FILTER (WHERE selected) AS trueRows,
       count(*) FILTER (WHERE NOT selected) AS falseRows,
       count(*) FILTER (WHERE selected IS NULL) AS nullRows,
       list_sort(list(DISTINCT name)) AS spellings
FROM clinical_characteristics
GROUP BY evaluationId, lower(name)
HAVING count(*) FILTER (WHERE selected) > 0 AND count(*) FILTER (WHERE NOT selected) > 0
