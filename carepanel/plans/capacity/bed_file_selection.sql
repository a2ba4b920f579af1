-- uses: period_labels
WITH periods AS (
    SELECT file_id, replace(max(period), '/', '') AS period
    FROM period_labels
    WHERE sheet_no = 1 AND row_no BETWEEN 1 AND 20
    GROUP BY file_id
    HAVING count(*) = 1
)
SELECT file_id, publisher, folder, period, CASE
    WHEN period IS NULL THEN 'no_period'
    WHEN row_number() OVER (PARTITION BY publisher, folder, period, regexp_extract(file_name, '\.([^.]*)$', 1)
                            ORDER BY landed_at DESC, file_id DESC) > 1 THEN 'replaced'
    WHEN file_name LIKE '%xlsx' THEN 'used'
    ELSE 'legacy_format' END AS status
FROM landed_files LEFT JOIN periods USING (file_id)
WHERE folder IN ('beds_overnight', 'beds_day')
