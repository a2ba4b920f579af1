-- uses: area_code_lookup
SELECT fact_id, year, month, quarter, coalesce(health_code, org) AS org, metric, frequency,
       numerator, denominator, value
FROM ratio_facts LEFT JOIN area_code_lookup ON stat_code = org AND org LIKE 'E%'
WHERE org_type = 'icb' AND ratio_facts.org[1] IN ('E', 'Q')
