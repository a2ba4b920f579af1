-- uses: referral_waits_tidy, org_area_bridge, calendar_months
WITH rates AS (
    SELECT year, quarter, area, metric, coalesce(sum(numerator), 0) / nullif(sum(denominator), 0) AS rate
    FROM referral_waits_tidy JOIN calendar_months USING (month) LEFT JOIN org_area_bridge ON org_code = org
    WHERE org != '-'
    GROUP BY ALL
)
SELECT year, quarter, area AS org,
       max(rate) FILTER (metric LIKE '%(admitted)') AS admitted_18plus_weeks,
       max(rate) FILTER (metric LIKE '%(not admitted)') AS non_admitted_18plus_weeks
FROM rates
GROUP BY ALL
