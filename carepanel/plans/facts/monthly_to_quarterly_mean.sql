-- uses: calendar_months
SELECT year, calendar_months.quarter, org, org_name, metric,
       avg(numerator) AS numerator, avg(denominator) AS denominator,
       avg(numerator) / nullif(avg(denominator), 0) AS value, 'quarterly' AS frequency
FROM ratio_facts LEFT JOIN calendar_months USING (month)
WHERE ratio_facts.frequency = 'monthly'
GROUP BY 1, 2, 3, 4, 5
