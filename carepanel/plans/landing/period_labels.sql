-- Every period label in column 2, with the content beside it.
SELECT tag.file_id, tag.sheet, tag.sheet_no, tag.row_no, beside.content AS period
FROM sheet_cells AS tag
LEFT JOIN (SELECT * FROM sheet_cells WHERE col_no = 3) AS beside USING (file_id, sheet, row_no)
WHERE tag.col_no = 2 AND tag.content = 'Period:'
