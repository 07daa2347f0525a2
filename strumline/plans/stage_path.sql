-- Raw and curated layout paths of each catalogued image.
SELECT id,
       '/data/guitar-images/raw/' || lower(source) || '/' || label || '/' || original_filename AS raw_path,
       '/data/guitar-images/curated/' || label || '/' || original_filename AS curated_path
FROM image_catalog
