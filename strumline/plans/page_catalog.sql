-- Electric images, newest first, skipping 100 rows and returning the next 1000.
SELECT id, ingested_at, position
FROM (
  SELECT id, ingested_at,
         row_number() OVER (ORDER BY ingested_at DESC, id DESC) AS rn,
         row_number() OVER (ORDER BY ingested_at DESC, id DESC) - 100 AS position
  FROM image_catalog
  WHERE label = 'electric'
) AS ranked
WHERE rn > 100 AND rn <= 1100
