-- Evaluations whose diagnosis is not exactly 'NEP', nulls included.
SELECT id, imageId, diagnosis, dermId, createdAt, loadedAt FROM evaluations WHERE diagnosis IS DISTINCT FROM 'NEP'
