-- uses: unit_lookup_lines, unit_populations, census_on_old_units
WITH populations AS (
    SELECT year, unit, CASE WHEN count(population) = count(*) THEN sum(population) END AS population
    FROM (FROM unit_populations UNION ALL BY NAME FROM census_on_old_units)
    GROUP BY year, unit
)
SELECT geography, year, unit, code, population, icb22cdh AS area
FROM unit_lookup_lines
LEFT JOIN populations USING (year, unit)
LEFT JOIN unit_areas ON lsoa11cd = unit
