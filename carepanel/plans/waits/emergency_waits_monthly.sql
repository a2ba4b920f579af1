-- uses: period_labels, calendar_months
WITH sheets AS (
    SELECT sheet_cells.*
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE folder = 'emergency' AND regexp_matches(sheet, '(STP|System) Level Data')
    QUALIFY sheet_no = min(sheet_no) OVER (PARTITION BY file_id)
), periods AS (
    SELECT file_id, sheet, period[-4:]::INT AS year, month
    FROM (SELECT file_id, sheet, first(period ORDER BY row_no) AS period FROM period_labels GROUP BY ALL)
    JOIN calendar_months ON name = regexp_extract(period, '^(\w+) \d{4}$', 1)
), cells AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_group
    FROM sheets
    WHERE row_no BETWEEN 15 AND 500 AND col_no BETWEEN 2 AND 31 AND content NOT IN ('', '-', 'N/A')
), grouped AS (
    SELECT *, arg_max(content, col_no) FILTER (is_group) OVER (PARTITION BY file_id ORDER BY col_no) AS category,
           dense_rank() OVER (PARTITION BY file_id, is_group ORDER BY col_no) AS nth
    FROM cells
    QUALIFY NOT is_group
), body AS (
    SELECT *, max(if(content = 'Total Attendances > 4 hours', 'Total attendances', content)) FILTER (is_heading)
                  OVER (PARTITION BY file_id, col_no) AS department,
           regexp_full_match(category,
               'A&E attendances (>|greater than) 4 hours from arrival to admission, transfer or discharge') AS is_long,
           try_cast(regexp_extract(content, '^\s*([-+.0-9eE]+)\s*$', 1) AS DOUBLE) AS attendances
    FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_heading FROM grouped WHERE nth > 2)
    QUALIFY NOT is_heading
)
SELECT file_id, row_no, year, month, org,
       'Proportion of A&E attendances greater than 4 hours (' || department || ')' AS metric,
       first(attendances ORDER BY col_no) FILTER (is_long) AS numerator,
       first(attendances ORDER BY col_no) FILTER (NOT is_long) AS denominator,
       numerator / nullif(denominator, 0) AS value
FROM body
JOIN (SELECT file_id, row_no, content AS org FROM grouped WHERE nth = 1) USING (file_id, row_no)
LEFT JOIN periods USING (file_id, sheet)
WHERE (is_long OR category = 'A&E attendances')
  AND department IN ('Type 1 Departments - Major A&E', 'Type 2 Departments - Single Specialty',
                     'Type 3 Departments - Other A&E/Minor Injury Unit', 'Total attendances')
GROUP BY 1, 2, 3, 4, 5, 6
