-- Catalog rows of one source and label (exact text).
SELECT id, source, label
FROM image_catalog
WHERE source = 'UNSPLASH' AND label = 'acoustic'
