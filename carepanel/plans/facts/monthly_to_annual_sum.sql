-- uses: facts_by_year_type
SELECT year, org, org_name, metric,
       coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator,
       coalesce(sum(numerator), 0) / nullif(coalesce(sum(denominator), 0), 0) AS value, frequency
FROM facts_by_year_type
WHERE published_as = 'monthly'
GROUP BY frequency, year, org, org_name, metric
