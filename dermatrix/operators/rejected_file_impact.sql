-- Per rejected file: its sound lines, the images they touch, and those that no accepted evaluations file names.
WITH split AS (
  SELECT fileName, lineNo, line, regexp_extract(fileName, '^uploads/([^/]+)/', 1) AS kind,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: CASE WHEN regexp_full_match(f, '"[^"]*"') THEN f[2:-2] ELSE f END) AS raw
  FROM upload_lines WHERE lineNo > 1
), parsed AS (
  SELECT fileName, lineNo, line, kind, list_transform(raw, lambda f: nullif(f, '')) AS fields,
         len(raw) AS n,
         CASE kind WHEN 'derms' THEN 2 WHEN 'evaluations' THEN 4 WHEN 'clinicalCharacteristics' THEN 3
                   WHEN 'unfitReasons' THEN 2 END AS expected
  FROM split
), checked AS (
  SELECT *,
    CASE WHEN n <> expected THEN 'field_count'
         WHEN kind = 'evaluations' AND NOT ((fields[1] IS NULL OR (regexp_full_match(fields[1], '-?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL))
                                        AND (fields[2] IS NULL OR (regexp_full_match(fields[2], '-?[0-9]+') AND try_cast(fields[2] AS BIGINT) IS NOT NULL))) THEN 'bad_bigint'
         WHEN kind IN ('clinicalCharacteristics', 'unfitReasons')
              AND NOT (fields[1] IS NULL OR (regexp_full_match(fields[1], '-?[0-9]+') AND try_cast(fields[1] AS BIGINT) IS NOT NULL)) THEN 'bad_bigint'
         WHEN kind = 'clinicalCharacteristics' AND NOT (fields[3] IS NULL OR lower(fields[3]) IN ('true', 'false')) THEN 'bad_boolean'
    END AS reason
  FROM parsed
), rejected AS (
  SELECT DISTINCT fileName FROM checked WHERE reason IS NOT NULL
), sound AS (
  SELECT fileName, kind, fields, fileName IN (SELECT fileName FROM rejected) AS lost FROM checked WHERE reason IS NULL
), readings AS (
  SELECT fileName, lost, try_cast(fields[1] AS BIGINT) AS id, try_cast(fields[2] AS BIGINT) AS imageId, fields[3] AS diagnosis, fields[4] AS dermId
  FROM sound WHERE kind = 'evaluations' AND fields[2] IS NOT NULL
), touched AS (
  SELECT fileName, imageId FROM readings WHERE lost
  UNION
  SELECT s.fileName, r.imageId FROM sound s JOIN readings r ON r.dermId = s.fields[1] WHERE s.lost AND s.kind = 'derms'
  UNION
  SELECT s.fileName, r.imageId FROM sound s JOIN readings r ON r.id = try_cast(s.fields[1] AS BIGINT)
  WHERE s.lost AND s.kind = CASE WHEN r.diagnosis = 'NEP' THEN 'unfitReasons' ELSE 'clinicalCharacteristics' END
), images AS (
  SELECT fileName, count(*) AS images,
         count(*) FILTER (WHERE imageId NOT IN (SELECT imageId FROM readings WHERE NOT lost)) AS missingImages
  FROM touched GROUP BY fileName
), lines AS (
  SELECT fileName, count(*) AS soundLines FROM sound WHERE lost GROUP BY fileName
)
SELECT r.fileName, regexp_extract(r.fileName, '^uploads/([^/]+)/', 1) AS kind, coalesce(l.soundLines, 0) AS soundLines,
       coalesce(i.images, 0) AS images, coalesce(i.missingImages, 0) AS missingImages
FROM rejected r LEFT JOIN lines l USING (fileName) LEFT JOIN images i USING (fileName)
