-- uses: social_care_file_selection
WITH anchored AS (
    SELECT sheet_cells.*, year
    FROM sheet_cells JOIN social_care_file_selection USING (file_id)
    WHERE status = 'used' AND sheet = 'T1' AND content IS NOT NULL
    QUALIFY row_no >= min(row_no) FILTER (content IN ('Geography code', 'Local Authority code and description'))
                      OVER (PARTITION BY file_id)
), cells AS (
    SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY col_no) AS nth FROM anchored
), labels AS (
    SELECT file_id, row_no, max(content) FILTER (nth = 4) AS region,
           coalesce(nullif(max(content) FILTER (nth = 1), ''), region) AS org
    FROM cells
    GROUP BY file_id, row_no
), body AS (
    SELECT *, arg_max(content, col_no) FILTER (nth_row = 1) OVER (PARTITION BY file_id ORDER BY col_no) AS measure
    FROM (SELECT *, dense_rank() OVER (PARTITION BY file_id ORDER BY row_no) AS nth_row FROM cells WHERE nth > 5)
    QUALIFY nth_row > 2
), sums AS (
    SELECT file_id, year, org, region, measure, CASE WHEN count(num) = count(*) THEN sum(num) END AS total
    FROM body JOIN labels USING (file_id, row_no)
    WHERE org LIKE 'E%' AND NOT regexp_matches(org, 'E92|E12')
    GROUP BY ALL
)
SELECT file_id, year, org, region,
       'Gross Total Expenditure (£000s) per individual with long term support during the year' AS metric,
       max(total) FILTER (measure = 'Gross Total Expenditure') AS numerator,
       max(total) FILTER (measure = 'Long Term Support during the year') AS denominator,
       numerator / nullif(denominator, 0) AS value, 'annual financial' AS frequency
FROM sums
GROUP BY file_id, year, org, region
