-- uses: bed_occupancy_quarterly, sickness_absence_quarterly, covid_occupancy_quarterly, referral_waits_quarterly
-- uses: registered_population_by_area, completed_pathways_vs_baseline, calendar_months
WITH population_snapshots AS (
    SELECT year, month, calendar_months.quarter, org, population
    FROM registered_population_by_area LEFT JOIN calendar_months USING (month)
), beds AS (
    SELECT *, (year, quarter, org) AS financial, (if(quarter = 4, year + 1, year), quarter, org) AS calendar
    FROM bed_occupancy_quarterly
)
SELECT beds.* EXCLUDE (financial, calendar), absence.* EXCLUDE (year, quarter, org),
       covid.* EXCLUDE (year, quarter, org), waits.* EXCLUDE (year, quarter, org),
       staff.* EXCLUDE (year, quarter, org), done.* EXCLUDE (year, quarter, org)
FROM beds
LEFT JOIN sickness_absence_quarterly AS absence
       ON (absence.year, absence.quarter, absence.org) IS NOT DISTINCT FROM calendar
LEFT JOIN covid_occupancy_quarterly AS covid
       ON (covid.year, covid.quarter, covid.org) IS NOT DISTINCT FROM financial
LEFT JOIN referral_waits_quarterly AS waits
       ON (waits.year, waits.quarter, waits.org) IS NOT DISTINCT FROM calendar
LEFT JOIN ({{staffing_measures}}) AS staff
       ON (staff.year, staff.quarter, staff.org) IS NOT DISTINCT FROM calendar
LEFT JOIN completed_pathways_vs_baseline AS done
       ON (done.year, done.quarter, done.org) IS NOT DISTINCT FROM financial
