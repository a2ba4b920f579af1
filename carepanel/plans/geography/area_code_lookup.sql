-- uses: latest_responses
WITH cells AS (
    SELECT *, max(content) FILTER (row_no = 1) OVER (PARTITION BY file_id, col_no) AS heading
    FROM sheet_cells JOIN landed_files USING (file_id)
    WHERE folder = 'area_codes' AND sheet_no = 1
), pairs AS (
    SELECT max(content) FILTER (heading = 'ICB22CD') AS stat_code,
           max(content) FILTER (heading = 'ICB22CDH') AS health_code
    FROM cells
    WHERE row_no > 1
    GROUP BY file_id, row_no
    UNION
    SELECT feature ->> '$.properties.ICB23CD', feature ->> '$.properties.ICB23CDH'
    FROM (SELECT unnest(json_extract(document, '$.features[*]')) AS feature
          FROM latest_responses WHERE kind = 'icb_codes')
)
SELECT * FROM pairs WHERE stat_code IS NOT NULL AND health_code IS NOT NULL
