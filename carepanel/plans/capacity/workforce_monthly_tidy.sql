-- uses: workforce_sheet_validation
WITH cells AS (
    SELECT * FROM sheet_cells JOIN workforce_sheet_validation USING (file_id)
    WHERE status = 'ok' AND sheet_no = 4 AND content IS NOT NULL
), staff_columns AS (
    SELECT file_id, col_no, content AS staff_group FROM cells WHERE row_no = header_row AND col_no >= total_col
), data_rows AS (
    SELECT file_id, row_no, year, month, content AS org
    FROM cells
    WHERE row_no > header_row AND col_no = total_col - 1 AND content != 'Organisation code'
)
SELECT file_id, row_no, col_no, data_rows.year, data_rows.month, org, staff_group,
       try_cast(regexp_extract(content, '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE) AS fte
FROM data_rows JOIN staff_columns USING (file_id) LEFT JOIN cells USING (file_id, row_no, col_no)
