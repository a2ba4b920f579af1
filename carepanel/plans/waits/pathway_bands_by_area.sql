-- uses: pathway_bands_quarterly, org_area_bridge
SELECT year, quarter, area AS org, pathway_type, sum(COLUMNS('^(weeks_.*|total.*)$') / coalesce(divisor, 1)) AS "\1"
FROM pathway_bands_quarterly LEFT JOIN org_area_bridge ON org_code = org
GROUP BY year, quarter, area, pathway_type
