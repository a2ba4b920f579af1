SELECT org_type, org, metric, frequency, year, month, quarter, fact_id, org_name, numerator, denominator, value,
       count(DISTINCT fact_id) OVER fact AS versions
FROM ratio_facts
WINDOW fact AS (PARTITION BY org_type, org, metric, frequency, year, month, quarter)
QUALIFY row_number() OVER (fact ORDER BY published_at DESC, fact_id DESC) = 1
