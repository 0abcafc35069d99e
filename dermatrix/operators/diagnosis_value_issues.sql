-- Diagnosis values that are neither a plain code nor exactly 'NEP', by issue class.
WITH ev AS (
  SELECT DISTINCT id, diagnosis FROM evaluations
), classed AS (
  SELECT id, diagnosis,
         CASE WHEN diagnosis IS NULL THEN 'null'
              WHEN diagnosis = 'NEP' OR regexp_full_match(diagnosis, '[A-Z][0-9]{2}(\.[0-9]+)?') THEN NULL
              WHEN regexp_full_match(diagnosis, '\s*') THEN 'empty'
              WHEN upper(trim(diagnosis)) = 'NEP' THEN 'nep_variant'
              WHEN length(diagnosis) > 20 THEN 'long_text'
              ELSE 'other' END AS issue
  FROM ev
), counts AS (
  SELECT issue, count(*) AS evaluations FROM classed WHERE issue IS NOT NULL GROUP BY issue
), examples AS (
  SELECT issue, diagnosis,
         row_number() OVER (PARTITION BY issue ORDER BY length(diagnosis), diagnosis) AS rn
  FROM (SELECT DISTINCT issue, diagnosis FROM classed WHERE issue IS NOT NULL AND diagnosis IS NOT NULL) t
)
SELECT c.issue, c.evaluations,
       CASE WHEN c.issue = 'null' THEN NULL
            ELSE coalesce((SELECT list(x.diagnosis ORDER BY x.rn) FROM examples x WHERE x.issue = c.issue AND x.rn <= 3), []) END AS examples
FROM counts c
