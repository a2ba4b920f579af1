WITH sheets AS (
    SELECT file_id, folder, sheet, min(sheet_no) AS sheet_no, count(content) AS cells,
           min(row_no) FILTER (content IS NOT NULL) AS first_row, max(row_no) FILTER (content IS NOT NULL) AS last_row,
           min(col_no) FILTER (content IS NOT NULL) AS first_col, max(col_no) FILTER (content IS NOT NULL) AS last_col
    FROM sheet_cells LEFT JOIN landed_files USING (file_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, list_position(['System', 'ICB', 'Commissioner'], sheet) AS priority FROM sheets
)
SELECT * EXCLUDE (priority), coalesce(CASE
    WHEN folder = 'referrals' THEN priority = min(priority) OVER (PARTITION BY file_id)
    WHEN folder = 'cancer' THEN sheet LIKE '62%'
    WHEN folder = 'emergency' THEN regexp_matches(sheet, '(STP|System) Level Data')
    WHEN folder = 'unit_population' THEN sheet LIKE '%Persons%'
    WHEN folder IN ('beds_overnight', 'beds_day') THEN sheet LIKE '%Trust by Sector'
    WHEN folder = 'covid' THEN sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter')
    WHEN folder = 'discharge' THEN sheet = 'Table 2'
    WHEN folder = 'social_care' THEN sheet = 'T1'
    WHEN folder = 'workforce' THEN sheet_no = 4
    WHEN folder = 'area_codes' THEN sheet_no = 1
    END, false) AS picked
FROM ranked
