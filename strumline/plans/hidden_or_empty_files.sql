-- Files that readers skip silently: empty ones and names starting with '.' or '_'.
SELECT path,
       CASE WHEN length = 0 THEN 'empty'
            WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), '.') THEN 'hidden'
            ELSE 'underscore' END AS reason
FROM image_files
WHERE length = 0
   OR starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
   OR starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
