-- uses: referral_file_selection
WITH sheets AS (
    SELECT *, list_position(['System', 'ICB', 'Commissioner'], sheet) AS priority
    FROM sheet_cells JOIN referral_file_selection USING (file_id)
    WHERE status = 'used'
    QUALIFY priority = min(priority) OVER (PARTITION BY file_id)
), cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY col_no) - (sheet = 'Commissioner')::INT AS nth
    FROM sheets
    WHERE content IS NOT NULL AND row_no > 13
), labels AS (
    SELECT file_id, row_no, max(content) FILTER (nth = 1) AS org, max(content) FILTER (nth = 2) AS org_name
    FROM cells
    GROUP BY ALL
    HAVING max(content) FILTER (nth = 4) = 'Total'
), body AS (
    SELECT *, max(content) FILTER (is_heading) OVER (PARTITION BY file_id, col_no) AS measure,
           coalesce(try_cast(regexp_extract(replace(content, '-', '0'), '^\s*([+.0-9eE]+)\s*$', 1) AS DOUBLE), 0)
               AS pathways
    FROM (SELECT *, row_no = min(row_no) OVER (PARTITION BY file_id) AS is_heading FROM cells WHERE nth > 4)
    QUALIFY NOT is_heading
), sums AS (
    SELECT file_id, year, month, org, org_name, admission_type,
           sum(pathways) FILTER (measure = 'Total number of completed pathways (with a known clock start)') AS total,
           sum(pathways) FILTER (list_contains(['>' || week || '-' || (week + 1) FOR week IN range(18)], measure))
               AS in_time
    FROM body JOIN labels USING (file_id, row_no)
    GROUP BY ALL
)
SELECT file_id, year, month, org, org_name,
       'Proportion of completed pathways greater than 18 weeks from referral (' || admission_type || ')' AS metric,
       total - in_time AS numerator, total AS denominator, (total - in_time) / nullif(total, 0) AS value
FROM sums
WHERE total IS NOT NULL OR in_time IS NOT NULL
