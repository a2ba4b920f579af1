-- The cells of the unit rows in each population workbook, with their heading, unit and year.
WITH persons AS (
    SELECT sheet_cells.*, try_cast(regexp_extract(file_name, '\d{4}') AS INT) AS year
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE folder = 'unit_population' AND sheet LIKE '%Persons%'
    QUALIFY sheet_no = min(sheet_no) OVER (PARTITION BY file_id)
), headed AS (
    SELECT *, max(content) FILTER (row_no = 5) OVER (PARTITION BY file_id, col_no) AS heading,
           min(col_no) FILTER (row_no = 5 AND content IS NOT NULL) OVER (PARTITION BY file_id) AS code_col
    FROM persons
)
SELECT *, max(content) FILTER (col_no = code_col) OVER (PARTITION BY file_id, row_no) AS unit
FROM headed
WHERE row_no > 5
QUALIFY unit LIKE 'E%'
