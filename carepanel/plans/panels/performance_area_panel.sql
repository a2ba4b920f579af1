-- uses: emergency_waits_monthly, cancer_waits_monthly, discharge_delay_monthly, commissioner_code_lookup
WITH planning_area_facts AS (
    SELECT *, NULL::INT AS quarter, 'monthly' AS frequency
    FROM emergency_waits_monthly
    WHERE metric LIKE '%(Total attendances)'
), moved AS (
    SELECT 'emergency' AS source, year, month, org, numerator, denominator FROM ({{facts_moved_by_era}})
    UNION ALL
    SELECT 'cancer', year, month, coalesce(health_code, org), numerator, denominator
    FROM cancer_waits_monthly LEFT JOIN commissioner_code_lookup ON stat_code = org
    WHERE org LIKE 'E%'
    UNION ALL
    SELECT 'discharge', year, month, org, numerator, denominator FROM discharge_delay_monthly
), rates AS (
    SELECT source, if(quarter = 4, year - 1, year) AS year, quarter, org,
           sum(numerator) / nullif(sum(denominator), 0) AS rate
    FROM (FROM moved WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN calendar_months USING (month)
    GROUP BY 1, 2, 3, 4
)
SELECT year, quarter, org,
       max(rate) FILTER (source = 'emergency') AS emergency_over_4h_rate,
       max(rate) FILTER (source = 'cancer') AS cancer_within_standard_rate,
       max(rate) FILTER (source = 'discharge') AS discharge_delay_rate
FROM rates
GROUP BY ALL
