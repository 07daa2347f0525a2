-- Catalog records of the candidates' (source, source_id) pairs.
SELECT k.source, k.source_id, c.id
FROM (SELECT DISTINCT source, source_id FROM ingest_candidates
      WHERE source IS NOT NULL AND source_id IS NOT NULL) AS k
JOIN image_catalog AS c ON c.source = k.source AND c.source_id = k.source_id
