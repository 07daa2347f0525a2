-- One row per content hash: the earliest-ingested copy, copy count, label conflict.
SELECT image_hash,
       arg_min_null(id, (ingested_at, id)) AS id,
       arg_min_null(internal_id, (ingested_at, id)) AS internal_id,
       arg_min_null(source, (ingested_at, id)) AS source,
       arg_min_null(label, (ingested_at, id)) AS label,
       arg_min_null(image_url, (ingested_at, id)) AS image_url,
       count(*) AS copies,
       count(DISTINCT label) > 1 AS label_conflict
FROM image_catalog
WHERE image_hash IS NOT NULL AND width > 0 AND height > 0
GROUP BY image_hash
