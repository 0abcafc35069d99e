-- The registry as exported: id and name.
SELECT id, name FROM derms
