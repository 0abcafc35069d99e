-- Registry problems: repeated ids, names equal ignoring case, null names.
SELECT 'repeated_id' AS problem, id AS value, count(*) AS rows FROM derms GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'name_clash', lower(name), count(*) FROM derms WHERE name IS NOT NULL GROUP BY lower(name) HAVING count(*) > 1
UNION ALL
SELECT 'null_name', id, count(*) FROM derms WHERE name IS NULL GROUP BY id
