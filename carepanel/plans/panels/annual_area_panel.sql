-- uses: aligned_area_panel
WITH years AS (
    SELECT year, org, count(*)::INT AS quarters,
           avg(COLUMNS('^(.*_bed_.*|fte_.*|.*_beds)$')) AS "\1",
           coalesce(sum(COLUMNS('^(completed_.*(?:admitted|all))$')), 0) AS "\1"
    FROM aligned_area_panel
    WHERE quarter IS NOT NULL
    GROUP BY year, org
)
SELECT year, org, quarters,
       overnight_bed_occupancy, overnight_bed_capacity,
       overnight_bed_occupancy / nullif(overnight_bed_capacity, 0) AS overnight_occupancy_rate,
       day_bed_occupancy, day_bed_capacity, day_bed_occupancy / nullif(day_bed_capacity, 0) AS day_occupancy_rate,
       fte_sick_days, fte_available_days, fte_sick_days / nullif(fte_available_days, 0) AS sickness_rate,
       covid_beds, occupied_beds, covid_beds / nullif(occupied_beds, 0) AS covid_occupancy_rate,
       completed_admitted, completed_non_admitted, completed_all
FROM years
