-- The matrix over every registered derm and the full attribute vocabulary.
WITH ev AS (
  SELECT DISTINCT id, imageId, diagnosis, dermId FROM evaluations
), named AS (
  SELECT e.imageId, e.dermId, d.name AS derm, e.id, e.diagnosis
  FROM ev e JOIN derms d ON d.id = e.dermId
  QUALIFY row_number() OVER (PARTITION BY e.imageId, e.dermId ORDER BY e.id DESC) = 1
), attrs AS (
  SELECT evaluationId, 'characteristic' AS kind, lower(name) AS attribute, bool_or(selected) AS value
  FROM clinical_characteristics GROUP BY 1, 2, 3
  UNION ALL
  SELECT evaluationId, 'unfit_reason', lower(unfitReason), true FROM unfit_reasons GROUP BY 1, 2, 3
), attached AS (
  SELECT n.*, a.kind, a.attribute, a.value
  FROM named n LEFT JOIN attrs a
    ON a.evaluationId = n.id
   AND a.kind = CASE WHEN n.diagnosis IS NOT DISTINCT FROM 'NEP' THEN 'unfit_reason' ELSE 'characteristic' END
), vocab(kind, attribute, k) AS (
  VALUES ('evaluationId', NULL, 0), ('diagnosis', NULL, 1),
         ('characteristic', 'scales', 2), ('characteristic', 'induration', 2), ('characteristic', 'erythema', 2),
         ('characteristic', 'papules', 2), ('characteristic', 'pustules', 2), ('characteristic', 'vesicles', 2),
         ('characteristic', 'crusts', 2), ('characteristic', 'lichenification', 2), ('characteristic', 'excoriation', 2),
         ('characteristic', 'atrophy', 2), ('characteristic', 'ulceration', 2), ('characteristic', 'telangiectasia', 2),
         ('characteristic', 'érosion', 2),
         ('unfit_reason', 'bad_light', 3), ('unfit_reason', 'bad_framing', 3), ('unfit_reason', 'blurry', 3),
         ('unfit_reason', 'too_far', 3), ('unfit_reason', 'hair_obstruction', 3), ('unfit_reason', 'reflection', 3),
         ('unfit_reason', 'wrong_body_site', 3), ('unfit_reason', 'low_resolution', 3)
), layout AS (
  SELECT d.id AS dermId, d.name AS derm, v.kind, v.attribute,
         row_number() OVER (ORDER BY d.id, v.k, v.attribute DESC) AS position
  FROM derms d, vocab v
), cells AS (
  SELECT imageId, dermId, 'evaluationId' AS kind, NULL AS attribute, CAST(id AS VARCHAR) AS value FROM named
  UNION ALL SELECT imageId, dermId, 'diagnosis', NULL, diagnosis FROM named
  UNION ALL SELECT imageId, dermId, kind, attribute, CAST(value AS VARCHAR) FROM attached WHERE attribute IS NOT NULL
)
SELECT i.imageId AS ImageId,
       list({'column': l.derm || '_' || coalesce(l.attribute, l.kind), 'value': c.value} ORDER BY l.position) AS cells
FROM (SELECT DISTINCT imageId FROM evaluations) i
CROSS JOIN layout l
LEFT JOIN cells c ON c.imageId = i.imageId AND c.dermId = l.dermId AND c.kind = l.kind
 AND c.attribute IS NOT DISTINCT FROM l.attribute
GROUP BY i.imageId
