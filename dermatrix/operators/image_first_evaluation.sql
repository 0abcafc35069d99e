-- Per image, its earliest evaluation (ties to the smallest id).
SELECT imageId, id, dermId, diagnosis, createdAt
FROM (SELECT DISTINCT * FROM evaluations WHERE createdAt IS NOT NULL) e
QUALIFY row_number() OVER (PARTITION BY imageId ORDER BY createdAt, id) = 1
