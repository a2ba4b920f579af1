-- uses: pathway_bands_quarterly
WITH totals AS (
    SELECT year, quarter, org, sum(total) AS completed
    FROM pathway_bands_quarterly
    WHERE pathway_type IN ('Completed Pathways For Admitted Patients', 'Completed Pathways For Non-Admitted Patients')
    GROUP BY ALL
)
SELECT totals.*, totals.completed / nullif(base.completed, 0) AS vs_baseline
FROM totals
LEFT JOIN (FROM totals WHERE year = 2018 AND quarter = 1) AS base ON base.org IS NOT DISTINCT FROM totals.org
