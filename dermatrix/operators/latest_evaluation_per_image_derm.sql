-- The highest-id evaluation of each (imageId, dermId).
SELECT imageId, dermId, id, diagnosis, createdAt, loadedAt
FROM (SELECT DISTINCT * FROM evaluations) e
QUALIFY row_number() OVER (PARTITION BY imageId, dermId ORDER BY id DESC) = 1
