WITH titles AS (
    SELECT file_id, replace(trim(regexp_replace(arg_min(content, row_no), '[\s\pZ]+', ' ', 'g')), ':', '') AS title
    FROM sheet_cells
    WHERE sheet = 'Title' AND col_no = 1 AND content LIKE 'Adult Social Care Activity and Finance%'
    GROUP BY file_id
), workbooks AS (
    SELECT *, file_id IN (SELECT file_id FROM sheet_cells WHERE sheet = 'T1') AS has_table
    FROM landed_files LEFT JOIN titles USING (file_id)
    WHERE folder = 'social_care'
)
SELECT file_id, publisher, title, try_cast(regexp_extract(title, '\d{4}') AS INT) AS year, CASE
    WHEN NOT has_table THEN 'no_table'
    WHEN title IS NULL THEN 'no_title'
    WHEN row_number() OVER (PARTITION BY publisher, title, has_table ORDER BY landed_at DESC, file_id DESC) > 1
        THEN 'replaced'
    ELSE 'used' END AS status
FROM workbooks
