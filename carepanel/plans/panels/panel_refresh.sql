WITH earlier_panel AS (
    WITH landed_files AS (FROM main.landed_files WHERE landed_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'),
         absence_history AS (FROM main.absence_history WHERE loaded_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'),
         absence_monthly AS (FROM main.absence_monthly WHERE loaded_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'),
         pathway_bands AS (FROM main.pathway_bands WHERE loaded_at < TIMESTAMPTZ '2022-07-01 00:00:00+00')
    SELECT 'old' AS side, * FROM ({{quarterly_area_panel}})
), sides AS (
    SELECT side, year, quarter, org, list_value(*COLUMNS(* EXCLUDE (side, year, quarter, org))) AS measures
    FROM (FROM earlier_panel UNION ALL SELECT 'new', * FROM ({{quarterly_area_panel}}))
), paired AS (
    SELECT year, quarter, org,
           first(measures) FILTER (side = 'old') AS earlier, first(measures) FILTER (side = 'new') AS later
    FROM sides
    GROUP BY ALL
), counted AS (
    SELECT *, len([i FOR i IN range(1, 26)
                   IF (earlier[i] IS NULL) != (later[i] IS NULL)
                   OR abs(earlier[i] - later[i]) > 1e-9 * greatest(abs(earlier[i]), abs(later[i]))])::INT AS differing
    FROM paired
)
SELECT year, quarter, org,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'deleted'
            WHEN differing > 0 THEN 'updated' ELSE 'unchanged' END AS change,
       CASE WHEN change IN ('updated', 'unchanged') THEN differing END AS changed_measures
FROM counted
