-- Evaluations after a headerless CSV round trip: strings trimmed, empty strings null.
SELECT id, imageId, nullif(trim(diagnosis), '') AS diagnosis, nullif(trim(dermId), '') AS dermId FROM evaluations
