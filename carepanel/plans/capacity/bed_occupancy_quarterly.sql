-- uses: bed_availability_tidy, org_area_bridge
WITH areas AS (
    SELECT year, quarter, area, metric,
           coalesce(sum(numerator / coalesce(divisor, 1)), 0) AS occupancy,
           coalesce(sum(denominator / coalesce(divisor, 1)), 0) AS capacity,
           occupancy / nullif(capacity, 0) AS rate
    FROM bed_availability_tidy LEFT JOIN org_area_bridge ON org_code = org
    GROUP BY year, quarter, area, metric
)
SELECT nights.year, nights.quarter, nights.area AS org,
       nights.occupancy AS overnight_bed_occupancy, nights.capacity AS overnight_bed_capacity,
       nights.rate AS overnight_occupancy_rate,
       days.occupancy AS day_bed_occupancy, days.capacity AS day_bed_capacity, days.rate AS day_occupancy_rate
FROM (FROM areas WHERE metric = 'Bed availability - overnight - General & Acute') AS nights
LEFT JOIN (FROM areas WHERE metric = 'Bed availability - day - General & Acute') AS days
       ON (nights.year, nights.quarter, nights.area) IS NOT DISTINCT FROM (days.year, days.quarter, days.area)
