-- For each requested internal id, whether the catalog held it.
SELECT k.internal_id,
       EXISTS (SELECT 1 FROM image_catalog AS c WHERE c.internal_id = k.internal_id) AS deleted
FROM (SELECT DISTINCT internal_id FROM ingest_candidates WHERE internal_id IS NOT NULL) AS k
