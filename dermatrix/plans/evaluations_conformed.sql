-- Evaluations conformed to the declared record.
SELECT id, imageId, diagnosis, dermId FROM evaluations
