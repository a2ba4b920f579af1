SELECT file_id, row_no, max(value) FILTER (col_no = 2) AS col1, max(value) FILTER (col_no = 3) AS col2
FROM (SELECT *, trim(content, ' ' || chr(9)) AS value FROM sheet_cells)
WHERE sheet_no = 1 AND row_no BETWEEN 1 AND 20 AND col_no IN (2, 3) AND value NOT IN ('N/A', '-', '')
GROUP BY ALL
