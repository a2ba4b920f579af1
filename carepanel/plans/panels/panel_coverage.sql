-- uses: bed_occupancy_quarterly, sickness_absence_quarterly, covid_occupancy_quarterly, referral_waits_quarterly
-- uses: workforce_per_population, completed_pathways_vs_baseline
WITH sides AS (
    SELECT unnest(['sickness_absence_quarterly', 'covid_occupancy_quarterly', 'referral_waits_quarterly',
                   'workforce_per_population', 'completed_pathways_vs_baseline']) AS source,
           year, quarter, org, 'beds' AS side
    FROM bed_occupancy_quarterly
    UNION ALL SELECT 'sickness_absence_quarterly', year, quarter, org, 'source' FROM sickness_absence_quarterly
    UNION ALL SELECT 'covid_occupancy_quarterly', year, quarter, org, 'source' FROM covid_occupancy_quarterly
    UNION ALL SELECT 'referral_waits_quarterly', year, quarter, org, 'source' FROM referral_waits_quarterly
    UNION ALL SELECT 'workforce_per_population', year, quarter, org, 'source' FROM workforce_per_population
    UNION ALL SELECT 'completed_pathways_vs_baseline', year, quarter, org, 'source' FROM completed_pathways_vs_baseline
)
SELECT source, year, quarter, count(*) FILTER (len(found) = 2) AS matched,
       count(*) FILTER (found = ['beds']) AS missing, count(*) FILTER (found = ['source']) AS lost
FROM (SELECT source, year, quarter, org, list(side) AS found FROM sides GROUP BY ALL)
GROUP BY ALL
