-- uses: workforce_monthly_tidy, org_area_bridge
SELECT year, month, area AS org, staff_group, coalesce(sum(fte / coalesce(divisor, 1)), 0) AS fte
FROM workforce_monthly_tidy LEFT JOIN org_area_bridge ON org_code = org
GROUP BY year, month, area, staff_group
