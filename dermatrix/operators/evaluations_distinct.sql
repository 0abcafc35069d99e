-- Every distinct evaluations row.
SELECT DISTINCT id, imageId, diagnosis, dermId, createdAt, loadedAt FROM evaluations
