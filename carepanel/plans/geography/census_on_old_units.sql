-- uses: census_unit_populations
WITH portions AS (
    SELECT lsoa11cd, year, population / count(*) OVER (PARTITION BY lsoa21cd) AS portion
    FROM unit_changes LEFT JOIN census_unit_populations ON unit = lsoa21cd
    WHERE lsoa11cd LIKE 'E%'
)
SELECT lsoa11cd AS unit, year, CASE WHEN count(portion) = count(*) THEN sum(portion) END AS population
FROM portions
GROUP BY ALL
