-- uses: covid_beds_tidy, org_area_bridge
SELECT *, covid_beds / nullif(occupied_beds, 0) AS covid_occupancy_rate
FROM (
    SELECT year, quarter, area AS org,
           coalesce(sum(covid_beds / coalesce(divisor, 1)), 0) AS covid_beds,
           coalesce(sum(occupied_beds / coalesce(divisor, 1)), 0) AS occupied_beds
    FROM covid_beds_tidy LEFT JOIN org_area_bridge ON org_code = org
    GROUP BY year, quarter, area
)
