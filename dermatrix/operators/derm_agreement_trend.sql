-- Agreement per month and derm pair over images both coded that month.
WITH coded AS (
  SELECT * FROM (
    SELECT e.*, CAST(date_trunc('month', timezone('UTC', e.createdAt)) AS DATE) AS month
    FROM (SELECT DISTINCT * FROM evaluations) e JOIN derms d ON d.id = e.dermId
    WHERE e.createdAt IS NOT NULL
  ) QUALIFY row_number() OVER (PARTITION BY month, imageId, dermId ORDER BY id DESC) = 1
), pairs AS (
  SELECT a.month, a.dermId AS dermA, b.dermId AS dermB, a.diagnosis AS da, b.diagnosis AS db
  FROM coded a JOIN coded b ON a.month = b.month AND a.imageId = b.imageId AND a.dermId < b.dermId
  WHERE a.diagnosis <> 'NEP' AND b.diagnosis <> 'NEP'
), chance AS (
  SELECT month, dermA, dermB, count(*) AS s FROM pairs a JOIN pairs b USING (month, dermA, dermB) WHERE a.da = b.db GROUP BY ALL
), observed AS (
  SELECT month, dermA, dermB, count(*) AS n, count(*) FILTER (WHERE da = db) AS a FROM pairs GROUP BY ALL
)
SELECT month, dermA, dermB, n AS images, a AS agreed, a / n AS agreement, coalesce(s, 0) / (n * n) AS expected,
       (n * a - coalesce(s, 0)) / nullif(n * n - coalesce(s, 0), 0) AS kappa
FROM observed LEFT JOIN chance USING (month, dermA, dermB)
