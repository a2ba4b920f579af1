-- uses: sheet_cell_headings, calendar_months
WITH cells AS (
    SELECT *, regexp_replace(column_heading, '^\s+|\s+$', '', 'g') AS measure,
           if(month IS NULL, try_cast(regexp_extract(group_heading, '^\d{4}-\d\d-\d\d$') AS DATE),
              make_date(try_cast(group_heading[-4:] AS INT), month, 1)) AS starts
    FROM sheet_cell_headings
    JOIN sheet_cells USING (file_id, sheet, row_no, col_no)
    JOIN landed_files USING (file_id)
    LEFT JOIN calendar_months ON name = regexp_extract(group_heading, '^(\w+) \d{4}$', 1)
    WHERE folder = 'cancer' AND sheet LIKE '62%'
)
SELECT file_id, row_no, year(starts)::INT AS year, month(starts)::INT AS month, label_1 AS org, label_2 AS org_name,
       sheet || ' (proportion within standard)' AS metric,
       first(num ORDER BY col_no) FILTER (measure = 'Within Standard') AS numerator,
       first(num ORDER BY col_no) FILTER (measure = 'Total Treated') AS denominator,
       numerator / nullif(denominator, 0) AS value, 'monthly' AS frequency
FROM cells
WHERE measure IN ('Within Standard', 'Total Treated')
GROUP BY 1, 2, 3, 4, 5, 6, 7
