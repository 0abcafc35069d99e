-- Per day of arrival: its files, whether a malformed line aborts the batch, and the rows written per kind.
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
), files AS (
  SELECT fileName, CAST(min(arrivedAt) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) FILTER (WHERE lineNo > 1) AS n,
         regexp_extract(fileName, '^uploads/([^/]+)/', 1) AS kind
  FROM upload_lines GROUP BY fileName
), bad AS (
  SELECT f.day, min(struct_pack(f := c.fileName, n := c.lineNo)) AS first
  FROM checked c JOIN files f USING (fileName) WHERE c.reason IS NOT NULL GROUP BY f.day
)
SELECT f.day, count(*) AS files, CAST(sum(n) AS BIGINT) AS dataLines, any_value(b.first) IS NOT NULL AS aborted,
       any_value(b.first).f AS badFile, any_value(b.first).n AS badLine,
       CAST(coalesce(sum(n) FILTER (WHERE b.first IS NULL AND kind = 'derms'), 0) AS BIGINT) AS derms,
       CAST(coalesce(sum(n) FILTER (WHERE b.first IS NULL AND kind = 'evaluations'), 0) AS BIGINT) AS evaluations,
       CAST(coalesce(sum(n) FILTER (WHERE b.first IS NULL AND kind = 'clinicalCharacteristics'), 0) AS BIGINT) AS clinicalCharacteristics,
       CAST(coalesce(sum(n) FILTER (WHERE b.first IS NULL AND kind = 'unfitReasons'), 0) AS BIGINT) AS unfitReasons
FROM files f LEFT JOIN bad b USING (day) GROUP BY f.day
