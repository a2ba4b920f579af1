WITH records AS (
    SELECT *, regexp_extract_all(
        ',' || if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), ',((?:"[^"]*"|[^,"])*)', 1
    ) AS fields
    FROM csv_lines
), raw_fields AS (
    SELECT file_id, member_name, line_no AS row_no, generate_subscripts(fields, 1) AS col_no, unnest(fields) AS field
    FROM records
), cells AS (
    SELECT *, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS content FROM raw_fields
)
SELECT file_id, member_name, row_no, col_no::INT AS col_no,
       max(content) FILTER (row_no = 1) OVER (PARTITION BY file_id, member_name, col_no) AS column_name, content
FROM cells
WHERE content != ''
