-- Every file under the raw folder, at any depth.
SELECT path, length, modification_time
FROM image_files
WHERE starts_with(path, '/data/guitar-images/raw/')
