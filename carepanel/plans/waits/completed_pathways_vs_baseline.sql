-- uses: pathway_bands_by_area
WITH completed AS (
    SELECT year, quarter, org,
           max(total) FILTER (pathway_type = 'Completed Pathways For Admitted Patients') AS completed_admitted,
           max(total) FILTER (pathway_type = 'Completed Pathways For Non-Admitted Patients') AS completed_non_admitted,
           completed_admitted + completed_non_admitted AS completed_all
    FROM pathway_bands_by_area
    GROUP BY year, quarter, org
    HAVING coalesce(completed_admitted, completed_non_admitted) IS NOT NULL
)
SELECT completed.*,
       completed.completed_admitted / nullif(base.completed_admitted, 0) AS completed_admitted_vs_baseline,
       completed.completed_non_admitted / nullif(base.completed_non_admitted, 0) AS completed_non_admitted_vs_baseline,
       completed.completed_all / nullif(base.completed_all, 0) AS completed_all_vs_baseline
FROM completed
LEFT JOIN (FROM completed WHERE year = 2018 AND quarter = 1) AS base ON base.org IS NOT DISTINCT FROM completed.org
