-- SHA-256 and byte count of every stored file.
SELECT path, sha256(content) AS image_hash, octet_length(content) AS content_bytes
FROM image_files
