-- Every raw characteristic and reason spelling with its attribute and row count.
SELECT 'characteristic' AS kind, name AS spelling, lower(name) AS attribute, count(*) AS rows FROM clinical_characteristics GROUP BY name
UNION ALL
SELECT 'unfit_reason', unfitReason, lower(unfitReason), count(*) FROM unfit_reasons GROUP BY unfitReason
