SELECT publisher, folder, file_name, file_id, url, octet_length(body) AS bytes, count(*) OVER name - 1 AS skipped
FROM landed_files
WINDOW name AS (PARTITION BY publisher, folder, file_name)
QUALIFY row_number() OVER (name ORDER BY landed_at, file_id) = 1
