-- uses: absence_monthly_tidy, org_directory, org_area_bridge, calendar_months
WITH monthly AS (
    SELECT year, month, area,
           coalesce(sum(numerator / divisor), 0) AS sick, coalesce(sum(denominator / divisor), 0) AS available
    FROM absence_monthly_tidy JOIN org_directory ON org_code = org JOIN org_area_bridge USING (org_code)
    WHERE metric = 'ESR absence (acute organisation type)' AND primary_role IN ('RO107', 'RO157', 'RO172', 'RO197')
    GROUP BY ALL
)
SELECT year, quarter, area AS org, avg(sick) AS fte_sick_days, avg(available) AS fte_available_days,
       avg(sick) / nullif(avg(available), 0) AS sickness_rate
FROM monthly LEFT JOIN calendar_months USING (month)
GROUP BY ALL
