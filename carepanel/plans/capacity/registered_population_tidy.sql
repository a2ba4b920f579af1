-- uses: csv_to_cells, calendar_months
WITH headers AS (
    SELECT file_id, member_name, list(content) AS names FROM csv_to_cells WHERE row_no = 1 GROUP BY ALL
), lines AS (
    SELECT file_id, file_name, member_name, line_no AS row_no, list_contains(names, 'ORG_TYPE') AS has_levels,
           [name FOR name IN ['CCG_CODE', 'NHSE_CCG_CODE', 'ORG_CODE'] IF list_contains(names, name)][1] AS org_column,
           if(list_contains(names, 'NUMBER_OF_PATIENTS'), 'NUMBER_OF_PATIENTS', 'TOTAL_ALL') AS count_column
    FROM csv_lines JOIN landed_files USING (file_id) LEFT JOIN headers USING (file_id, member_name)
    WHERE folder = 'patients' AND line_no > 1 AND line_text != ''
      AND (file_name LIKE '%csv' OR (file_name LIKE '%zip' AND member_name LIKE '%prac%'))
), records AS (
    SELECT file_id, file_name, max(content) FILTER (column_name = org_column) AS org,
           try_cast(regexp_extract(max(content) FILTER (column_name = count_column), '^\s*[+-]?\d+\s*$') AS BIGINT)
               AS patients
    FROM lines LEFT JOIN csv_to_cells USING (file_id, member_name, row_no)
    GROUP BY file_id, file_name, member_name, row_no, has_levels
    HAVING has_levels IS NOT TRUE OR count(*) FILTER (
        column_name || '=' || content IN ('ORG_TYPE=CCG', 'ORG_TYPE=ICB', 'AGE=ALL', 'SEX=ALL')) = 3
)
SELECT file_id, try_cast(regexp_extract(file_name, '\d{4}') AS INT) AS year, month, org,
       CASE WHEN count(patients) = count(*) THEN sum(patients)::BIGINT END AS population
FROM records LEFT JOIN calendar_months ON abbreviation = file_name[:3]
GROUP BY ALL
