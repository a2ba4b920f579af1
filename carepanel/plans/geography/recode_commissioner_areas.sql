-- uses: commissioner_code_lookup
SELECT fact_id, year, month, quarter, coalesce(health_code, org) AS org, metric, frequency,
       numerator, denominator, value
FROM ratio_facts LEFT JOIN commissioner_code_lookup ON stat_code = org
WHERE org_type = 'ccg' AND ratio_facts.org LIKE 'E%'
