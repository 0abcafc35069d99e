-- Every evaluation with its derm's name, or null.
SELECT e.id, e.imageId, e.diagnosis, e.dermId, d.name AS derm
FROM evaluations e LEFT JOIN derms d ON d.id = e.dermId
