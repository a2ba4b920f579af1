WITH cells AS (
    SELECT sheet_cells.*, row_no = min(row_no) OVER (PARTITION BY file_id, sheet) AS is_group
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE content IS NOT NULL AND row_no > CASE folder WHEN 'cancer' THEN 3 WHEN 'emergency' THEN 14 END
), grouped AS (
    SELECT *, arg_max(content, col_no) FILTER (is_group) OVER (PARTITION BY file_id, sheet ORDER BY col_no)
                  AS group_heading,
           dense_rank() OVER (PARTITION BY file_id, sheet, is_group ORDER BY col_no) AS nth
    FROM cells
    QUALIFY NOT is_group
), labelled AS (
    SELECT *, max(content) FILTER (nth = 1) OVER line AS label_1, max(content) FILTER (nth = 2) OVER line AS label_2
    FROM grouped
    WINDOW line AS (PARTITION BY file_id, sheet, row_no)
    QUALIFY nth > 2
)
SELECT file_id, sheet, row_no, col_no, group_heading, label_1, label_2,
       max(content) FILTER (is_heading) OVER (PARTITION BY file_id, sheet, col_no) AS column_heading, content
FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id, sheet) AS is_heading FROM labelled)
QUALIFY NOT is_heading
