-- Per upload month, the estimated share of images still undiagnosed after each hour of waiting.
WITH first AS (
  SELECT e.imageId, min(e.loadedAt) AS diagnosedAt
  FROM evaluations e JOIN derms d ON d.id = e.dermId
  WHERE e.diagnosis <> 'NEP'
  GROUP BY e.imageId
), waits AS (
  SELECT CAST(date_trunc('month', timezone('UTC', i.uploadedAt)) AS DATE) AS month, f.diagnosedAt,
         greatest(0, (epoch_us(coalesce(f.diagnosedAt, (SELECT max(loadedAt) FROM evaluations))) - epoch_us(i.uploadedAt)) // 3600000000) AS hour
  FROM images i LEFT JOIN first f ON f.imageId = i.imageId
  WHERE i.uploadedAt IS NOT NULL
), events AS (
  SELECT month, hour, count(*) AS diagnosed FROM waits WHERE diagnosedAt IS NOT NULL GROUP BY month, hour
), risk AS (
  SELECT e.month, e.hour, count(*) AS atRisk, any_value(e.diagnosed) AS diagnosed
  FROM events e JOIN waits w ON w.month = e.month AND w.hour >= e.hour
  GROUP BY e.month, e.hour
)
SELECT month, hour, atRisk, diagnosed,
       product(1 - diagnosed / atRisk) OVER (PARTITION BY month ORDER BY hour) AS waiting
FROM risk
