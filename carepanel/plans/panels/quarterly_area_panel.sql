-- uses: bed_occupancy_quarterly, sickness_absence_quarterly, covid_occupancy_quarterly
-- uses: workforce_per_population, completed_pathways_vs_baseline
SELECT beds.*, absence.* EXCLUDE (year, quarter, org), covid.* EXCLUDE (year, quarter, org),
       staff.* EXCLUDE (year, quarter, org), done.* EXCLUDE (year, quarter, org)
FROM bed_occupancy_quarterly AS beds
LEFT JOIN sickness_absence_quarterly AS absence
       ON (absence.year, absence.quarter, absence.org) IS NOT DISTINCT FROM (beds.year, beds.quarter, beds.org)
LEFT JOIN covid_occupancy_quarterly AS covid
       ON (covid.year, covid.quarter, covid.org) IS NOT DISTINCT FROM (beds.year, beds.quarter, beds.org)
LEFT JOIN workforce_per_population AS staff
       ON (staff.year, staff.quarter, staff.org) IS NOT DISTINCT FROM (beds.year, beds.quarter, beds.org)
LEFT JOIN completed_pathways_vs_baseline AS done
       ON (done.year, done.quarter, done.org) IS NOT DISTINCT FROM (beds.year, beds.quarter, beds.org)
