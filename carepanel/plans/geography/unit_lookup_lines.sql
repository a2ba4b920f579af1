-- uses: csv_to_cells
-- Every line of the yearly unit lookups that names a unit in the country.
WITH cells AS (
    SELECT *, upper(folder[6:]) AS geography, try_cast(regexp_extract(file_name, '\d{4}') AS INT) AS year,
           min(col_no) FILTER (column_name LIKE geography || '%CD') OVER member AS code_col,
           min(col_no) FILTER (column_name LIKE geography || '%NM') OVER member AS name_col
    FROM csv_to_cells JOIN landed_files USING (file_id)
    WHERE folder IN ('unit_stp', 'unit_utla')
    WINDOW member AS (PARTITION BY file_id, member_name)
)
SELECT file_id, member_name, row_no, publisher, geography, year,
       max(content) FILTER (column_name = 'LSOA11CD') AS unit,
       max(content) FILTER (col_no = code_col) AS code,
       max(content) FILTER (col_no = name_col) AS name
FROM cells
WHERE row_no > 1
GROUP BY ALL
HAVING unit LIKE 'E%'
