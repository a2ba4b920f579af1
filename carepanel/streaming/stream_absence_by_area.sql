-- uses: absence_returns, org_directory, org_area_bridge
SELECT *, numerator / nullif(denominator, 0) AS value
FROM (
    SELECT year, month, area AS org, metric,
           coalesce(sum(numerator / divisor), 0) AS numerator, coalesce(sum(denominator / divisor), 0) AS denominator
    FROM absence_returns JOIN org_directory ON org_code = org JOIN org_area_bridge USING (org_code)
    WHERE vintage = 'monthly' AND primary_role IN ('RO107', 'RO157', 'RO172', 'RO197')
    GROUP BY 1, 2, 3, 4
)
