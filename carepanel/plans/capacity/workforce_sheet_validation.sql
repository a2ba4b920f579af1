-- uses: calendar_months
WITH searched AS (
    SELECT * FROM sheet_cells WHERE sheet_no = 4 AND row_no BETWEEN 2 AND 51
), totals AS (
    SELECT file_id, col_no AS total_col, row_no AS header_row
    FROM searched
    WHERE content ILIKE '%total%'
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY col_no, row_no) = 1
), captions AS (
    SELECT file_id, try_cast(caption.digits AS INT) AS year, month
    FROM (SELECT *, regexp_extract(lower(content), '([a-z]+)\s+(\d{4})\s+monthly\s+data', ['word', 'digits']) AS caption
          FROM searched WHERE content ILIKE '%monthly%')
    JOIN calendar_months ON ends_with(caption.word, lower(name))
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_no, col_no) = 1
)
SELECT file_id, CASE
    WHEN file_id NOT IN (SELECT file_id FROM sheet_cells WHERE sheet_no = 4) THEN 'no_sheet'
    WHEN total_col IS NULL THEN 'no_total'
    WHEN total_col = 1 THEN 'total_first'
    WHEN month IS NULL THEN 'no_date'
    ELSE 'ok' END AS status, total_col, header_row, year, month
FROM landed_files LEFT JOIN totals USING (file_id) LEFT JOIN captions USING (file_id)
WHERE folder = 'workforce'
