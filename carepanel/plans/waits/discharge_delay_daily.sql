WITH cells AS (
    SELECT sheet_cells.*, row_no - min(row_no) FILTER (col_no = 5) OVER (PARTITION BY file_id) AS depth
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE folder = 'discharge' AND sheet = 'Table 2' AND content IS NOT NULL
    QUALIFY depth >= 0
), dated AS (
    SELECT *, (arg_max([dt], col_no) FILTER (depth = 0) OVER (PARTITION BY file_id ORDER BY col_no))[1] AS date,
           dense_rank() OVER (PARTITION BY file_id, depth = 0 ORDER BY col_no) AS nth
    FROM cells
    QUALIFY depth > 0
), labels AS (
    SELECT file_id, row_no, max(content) FILTER (nth = 1) AS region, max(content) FILTER (nth = 2) AS org,
           max(content) FILTER (nth = 3) AS org_name
    FROM dated
    GROUP BY ALL
), body AS (
    SELECT *, CASE max(content) FILTER (is_heading) OVER (PARTITION BY file_id, col_no)
        WHEN 'Number of patients who no longer meet the criteria to reside' THEN false
        WHEN 'Number of patients remaining in hospital who no longer meet the criteria to reside' THEN true
        END AS is_remaining
    FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_heading FROM dated WHERE nth > 3)
    QUALIFY NOT is_heading AND is_remaining IS NOT NULL
)
SELECT file_id, row_no, date, region, org, org_name,
       first(num ORDER BY col_no) FILTER (is_remaining) AS numerator,
       first(num ORDER BY col_no) FILTER (NOT is_remaining) AS denominator,
       numerator / nullif(denominator, 0) AS value
FROM body JOIN labels USING (file_id, row_no)
WHERE org LIKE 'Q%'
GROUP BY 1, 2, 3, 4, 5, 6
