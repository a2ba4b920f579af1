-- uses: calendar_months
WITH extract AS (
    SELECT 2000 + try_cast(regexp_extract(monthyr[4:5], '^\d\d$') AS INT) - (quarter = 4)::INT AS year, quarter,
           provider_org_code AS org, pathway_type, total, total_all, list_value(*COLUMNS('^gt_')) AS weeks
    FROM pathway_bands LEFT JOIN calendar_months ON abbreviation = monthyr[:3]
    WHERE treatment_function_name = 'Total'
), banded AS (
    SELECT *, [CASE WHEN list_count(band) = len(band) THEN list_sum(band) ELSE 0 END
               FOR band IN [weeks[1:18], weeks[19:52], weeks[53:104], weeks[105:105]]] AS bands
    FROM extract
)
SELECT year, quarter, org, pathway_type, sum(bands[1]) AS weeks_0_18, sum(bands[2]) AS weeks_18_52,
       sum(bands[3]) AS weeks_52_104, sum(bands[4]) AS weeks_104_plus,
       coalesce(sum(total), 0) AS total, coalesce(sum(total_all), 0) AS total_all
FROM banded
GROUP BY ALL
