-- uses: registered_population_tidy, org_area_bridge
SELECT year, month, CASE WHEN month = 1 THEN 4 WHEN month = 4 THEN 2 WHEN month = 7 THEN 3 WHEN month > 0 THEN 1 END
           AS quarter,
       area AS org, CASE WHEN count(population) = count(*) THEN sum(population)::BIGINT END AS population
FROM registered_population_tidy AS tidy LEFT JOIN org_area_bridge ON org_code = tidy.org
WHERE tidy.org != 'UNKNOWN'
GROUP BY year, month, area
