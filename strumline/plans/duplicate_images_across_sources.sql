-- Hashes catalogued under two or more sources.
SELECT image_hash, list_sort(list_distinct(list(source))) AS sources, count(*) AS rows
FROM image_catalog
WHERE image_hash IS NOT NULL
GROUP BY image_hash
HAVING count(DISTINCT source) >= 2
