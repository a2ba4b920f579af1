-- uses: calendar_months
SELECT year, calendar_months.quarter, org, org_name, metric,
       coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator,
       coalesce(sum(numerator), 0) / nullif(coalesce(sum(denominator), 0), 0) AS value, 'quarterly' AS frequency
FROM ratio_facts LEFT JOIN calendar_months USING (month)
WHERE ratio_facts.frequency = 'monthly'
GROUP BY 1, 2, 3, 4, 5
