-- Image counts per (source, label), per source, per label and overall.
SELECT source, label, count(*) AS images
FROM image_catalog
GROUP BY CUBE (source, label)
