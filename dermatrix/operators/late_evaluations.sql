-- Distinct evaluations loaded more than a day after they were made.
SELECT DISTINCT id, dermId, createdAt, loadedAt,
       (epoch_us(loadedAt) - epoch_us(createdAt)) / 3600000000.0 AS delayHours
FROM evaluations
WHERE createdAt IS NOT NULL AND epoch_us(loadedAt) - epoch_us(createdAt) > 86400000000
