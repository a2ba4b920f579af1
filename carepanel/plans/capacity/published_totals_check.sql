-- uses: bed_availability_tidy, covid_beds_tidy, workforce_monthly_tidy
WITH bed_cells AS (
    SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_group
    FROM (
        SELECT sheet_cells.*, folder
        FROM sheet_cells JOIN bed_file_selection USING (file_id)
        WHERE status = 'used' AND sheet LIKE '%Trust by Sector'
        QUALIFY sheet_no = min(sheet_no) OVER (PARTITION BY file_id)
    )
    WHERE content IS NOT NULL AND row_no > 13 AND row_no NOT IN (16, 17) AND col_no NOT IN (1, 12, 18)
), bed_columns AS (
    SELECT *, arg_max(content, col_no) FILTER (is_group) OVER (PARTITION BY file_id ORDER BY col_no) AS availability,
           dense_rank() OVER (PARTITION BY file_id, is_group ORDER BY col_no) AS nth
    FROM bed_cells
    QUALIFY NOT is_group AND nth > 5
), covid_tops AS (
    SELECT *, min(col_no) FILTER (row_no = 1 AND content = 'Code') OVER (PARTITION BY file_id, sheet) AS code_col
    FROM sheet_cells
    WHERE sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter') AND row_no <= 2
), places AS (
    SELECT file_id, sheet, 16 AS row_no, col_no, 'Bed availability - ' || folder[6:] || ' - ' || content AS item,
           CASE availability WHEN 'Occupied' THEN 'numerator' WHEN 'Available' THEN 'denominator' END AS measure
    FROM (FROM bed_columns QUALIFY row_no = min(row_no) OVER (PARTITION BY file_id))
    UNION ALL
    SELECT file_id, sheet, 2, col_no, content, if(sheet = 'Covid_Beds_Quarter', 'covid_beds', 'occupied_beds')
    FROM covid_tops
    QUALIFY row_no = 1
        AND count(content) FILTER (row_no = 2 AND col_no = code_col) OVER (PARTITION BY file_id, sheet) = 0
    UNION ALL
    SELECT file_id, sheet, header_row + 1, col_no, content, 'fte'
    FROM sheet_cells JOIN workforce_sheet_validation USING (file_id)
    WHERE status = 'ok' AND sheet_no = 4
    QUALIFY row_no = header_row AND col_no >= total_col AND count(*) FILTER (
        row_no = header_row + 1 AND col_no = total_col - 1 AND content != 'Organisation code'
    ) OVER (PARTITION BY file_id) = 0
), totals AS (
    SELECT file_id, item, measure, first(num ORDER BY col_no) AS published
    FROM places LEFT JOIN sheet_cells USING (file_id, sheet, row_no, col_no)
    GROUP BY ALL
), figures AS (
    SELECT file_id, metric AS item, unnest(['numerator', 'denominator']) AS measure,
           unnest([numerator, denominator]) AS figure
    FROM bed_availability_tidy
    UNION ALL
    SELECT file_id, quarter_label, unnest(['occupied_beds', 'covid_beds']), unnest([occupied_beds, covid_beds])
    FROM covid_beds_tidy
    UNION ALL
    SELECT file_id, staff_group, 'fte', fte FROM workforce_monthly_tidy
)
SELECT file_id, item, measure, published, count(*) AS facts, count(*) - count(figure) AS missing,
       coalesce(sum(figure), 0) AS tidied,
       CASE WHEN published IS NULL THEN 'no_total' WHEN abs(tidied - published) <= 0.501 THEN 'agrees'
           WHEN tidied < published THEN 'under' ELSE 'over' END AS status
FROM figures LEFT JOIN totals USING (file_id, item, measure)
GROUP BY file_id, item, measure, published
