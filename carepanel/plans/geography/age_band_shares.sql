-- uses: population_cells
WITH wanted AS (
    SELECT *, if(age = 90, '90+', age::TEXT) AS heading,
           if(age = 90, '90+', (age // 10 * 10) || '-' || (age // 10 * 10 + 9)) AS band
    FROM (SELECT *, unnest(range(91)) AS age FROM (SELECT DISTINCT file_id, row_no, year, unit FROM population_cells))
), bands AS (
    SELECT wanted.year, icb22cdh AS org, 'Proportion of population in age band (' || band || ')' AS metric,
           CASE WHEN count(num) = count(*) THEN sum(num) END AS numerator
    FROM wanted
    LEFT JOIN population_cells USING (file_id, row_no, heading)
    LEFT JOIN unit_areas ON lsoa11cd = wanted.unit
    GROUP BY ALL
)
SELECT *, CASE WHEN count(numerator) OVER area = 10 THEN sum(numerator) OVER area END AS denominator,
       numerator / nullif(denominator, 0) AS value, 'annual calendar' AS frequency
FROM bands
WINDOW area AS (PARTITION BY year, org)
