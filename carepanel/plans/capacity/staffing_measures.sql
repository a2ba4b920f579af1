-- uses: workforce_by_area_monthly, calendar_months
-- Sets staff against the rows of population_snapshots, which the surrounding statement defines.
WITH means AS (
    SELECT year, quarter, org, staff_group, avg(fte) AS fte
    FROM workforce_by_area_monthly JOIN calendar_months USING (month)
    GROUP BY ALL
), staff AS (
    SELECT year, quarter, org, map(list(staff_group), list(fte)) AS fte FROM means GROUP BY ALL
), people AS (
    SELECT (year, quarter, org) AS place, nullif(population, 0) / 1000 AS thousands
    FROM population_snapshots
    QUALIFY row_number() OVER (PARTITION BY year, quarter, org ORDER BY month DESC) = 1
)
SELECT year, quarter, org,
       fte['Total'] / thousands AS workforce_per_1000_pop,
       fte['HCHS Doctors'] / thousands AS doctors_per_1000_pop,
       fte['Nurses & health visitors'] / thousands AS nurses_per_1000_pop,
       fte['Ambulance staff'] / thousands AS ambulance_staff_per_1000_pop,
       fte['Scientific, therapeutic & technical staff'] / thousands AS technical_staff_per_1000_pop,
       (fte['Consultant'] + fte['Associate Specialist'] + fte['Staff Grade'] + fte['Specialty Doctor'])
           / nullif(fte['HCHS Doctors'], 0) AS senior_doctors_proportion_of_doctors,
       (fte['Managers'] + fte['Senior managers']) / nullif(fte['Total'], 0) AS managers_proportion_of_total_staff
FROM staff JOIN people ON place IS NOT DISTINCT FROM (year, quarter, org)
