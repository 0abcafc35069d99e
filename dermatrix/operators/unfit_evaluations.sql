-- Evaluations whose diagnosis is exactly 'NEP'.
SELECT id, imageId, diagnosis, dermId, createdAt, loadedAt FROM evaluations WHERE diagnosis = 'NEP'
