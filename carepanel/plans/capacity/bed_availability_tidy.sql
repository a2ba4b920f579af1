-- uses: bed_file_selection, calendar_months
WITH sheets AS (
    SELECT sheet_cells.*, folder
    FROM sheet_cells JOIN bed_file_selection USING (file_id)
    WHERE status = 'used' AND sheet LIKE '%Trust by Sector'
    QUALIFY sheet_no = min(sheet_no) OVER (PARTITION BY file_id)
), cells AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_group
    FROM sheets
    WHERE content IS NOT NULL AND row_no > 13 AND row_no NOT IN (16, 17) AND col_no NOT IN (1, 12, 18)
), grouped AS (
    SELECT *, arg_max(content, col_no) FILTER (is_group) OVER (PARTITION BY file_id ORDER BY col_no) AS availability,
           dense_rank() OVER (PARTITION BY file_id, is_group ORDER BY col_no) AS nth
    FROM cells
    QUALIFY NOT is_group
), labels AS (
    SELECT file_id, row_no, max(content) FILTER (nth = 1) AS financial_year, max(content) FILTER (nth = 2) AS name,
           max(content) FILTER (nth = 3) AS at_code, max(content) FILTER (nth = 4) AS org,
           max(content) FILTER (nth = 5) AS org_name
    FROM grouped
    GROUP BY ALL
), body AS (
    SELECT *, max(content) FILTER (is_heading) OVER (PARTITION BY file_id, col_no) AS category
    FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_heading FROM grouped WHERE nth > 5)
    QUALIFY NOT is_heading AND category IS NOT NULL
)
SELECT file_id, row_no,
       if(regexp_full_match(financial_year, '\d{4}-\d{2}'), try_cast(financial_year[:4] AS INT), -999) AS year,
       quarter, at_code, org, org_name, 'Bed availability - ' || folder[6:] || ' - ' || category AS metric,
       first(num ORDER BY col_no) FILTER (availability = 'Occupied') AS numerator,
       first(num ORDER BY col_no) FILTER (availability = 'Available') AS denominator,
       first(num ORDER BY col_no) FILTER (coalesce(availability, '') NOT IN ('Occupied', 'Available')) AS value
FROM body JOIN labels USING (file_id, row_no) LEFT JOIN calendar_months USING (name)
GROUP BY ALL
