-- uses: facts_by_year_type
SELECT year, org, org_name, metric,
       avg(numerator) AS numerator, avg(denominator) AS denominator,
       avg(numerator) / nullif(avg(denominator), 0) AS value, frequency
FROM facts_by_year_type
WHERE published_as = 'monthly'
GROUP BY frequency, year, org, org_name, metric
