-- Catalog records of the candidates' internal ids.
SELECT k.internal_id, c.id, c.source, c.label
FROM (SELECT DISTINCT internal_id FROM ingest_candidates WHERE internal_id IS NOT NULL) AS k
JOIN image_catalog AS c ON c.internal_id = k.internal_id
