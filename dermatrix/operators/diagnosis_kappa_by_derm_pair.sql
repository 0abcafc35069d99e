-- Cohen's kappa per derm pair over images both coded.
WITH counted AS (
  SELECT e.* FROM (SELECT DISTINCT * FROM evaluations) e
  JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), coded AS (
  SELECT * FROM counted WHERE diagnosis IS NOT NULL AND diagnosis <> 'NEP'
), pairs AS (
  SELECT a.imageId, a.dermId AS dermA, b.dermId AS dermB, a.diagnosis AS da, b.diagnosis AS db
  FROM coded a JOIN coded b ON a.imageId = b.imageId AND a.dermId < b.dermId
), obs AS (
  SELECT dermA, dermB, count(*) AS n, count(*) FILTER (WHERE da = db) AS agreed FROM pairs GROUP BY ALL
), ca AS (SELECT dermA, dermB, da AS c, count(*) AS na FROM pairs GROUP BY ALL),
cb AS (SELECT dermA, dermB, db AS c, count(*) AS nb FROM pairs GROUP BY ALL),
exp AS (
  SELECT ca.dermA, ca.dermB, sum(na * nb) AS eq FROM ca JOIN cb USING (dermA, dermB, c) GROUP BY ALL
)
SELECT o.dermA, o.dermB, o.n AS images, o.agreed / o.n AS observed,
       coalesce(e.eq, 0) / (o.n * o.n) AS expected,
       CASE WHEN coalesce(e.eq, 0) / (o.n * o.n) = 1 THEN NULL
            ELSE (o.agreed / o.n - coalesce(e.eq, 0) / (o.n * o.n)) / (1 - coalesce(e.eq, 0) / (o.n * o.n)) END AS kappa
FROM obs o LEFT JOIN exp e USING (dermA, dermB)
