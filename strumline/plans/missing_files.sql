-- Catalog rows whose stored path is absent from the file listing.
SELECT c.id, c.path, c.source, c.label
FROM image_catalog AS c
WHERE c.path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM image_files AS f WHERE f.path = c.path)
