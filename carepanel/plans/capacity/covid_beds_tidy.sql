WITH cells AS (
    SELECT sheet_cells.*
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE folder = 'covid' AND sheet IN ('Occupied_Beds_Quarter', 'Covid_Beds_Quarter')
), codes AS (
    SELECT file_id, sheet, row_no, content AS org
    FROM cells
    QUALIFY col_no = min(col_no) FILTER (row_no = 1 AND content = 'Code') OVER (PARTITION BY file_id, sheet)
        AND row_no > 1 AND content IS NOT NULL
), quarters AS (
    SELECT file_id, sheet, col_no, content AS quarter_label
    FROM cells
    WHERE row_no = 1 AND content NOT IN ('Code', 'Name') AND content NOT LIKE '%Region'
), long AS (
    SELECT file_id, sheet, org, quarter_label, sum(num) AS beds
    FROM codes JOIN quarters USING (file_id, sheet) LEFT JOIN cells USING (file_id, sheet, row_no, col_no)
    GROUP BY ALL
)
SELECT file_id, org, quarter_label,
       try_cast(regexp_extract(quarter_label[4:8], '^\d+$') AS INT) AS year,
       try_cast(regexp_extract(quarter_label[2], '^\d$') AS INT) AS quarter,
       occupied.beds AS occupied_beds, covid.beds AS covid_beds
FROM (FROM long WHERE sheet = 'Occupied_Beds_Quarter') AS occupied
LEFT JOIN (FROM long WHERE sheet = 'Covid_Beds_Quarter') AS covid USING (file_id, org, quarter_label)
