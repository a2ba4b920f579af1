-- uses: calendar_months
WITH current_facts AS (
    SELECT * EXCLUDE (quarter) FROM ratio_facts
    WHERE frequency = 'monthly'
    QUALIFY row_number() OVER (PARTITION BY org_type, org, metric, year, month
                               ORDER BY published_at DESC, fact_id DESC) = 1
)
SELECT *, numerator / nullif(denominator, 0) AS value
FROM (
    SELECT org_type, org, metric, year, quarter, count(*)::INT AS months,
           coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator
    FROM current_facts JOIN calendar_months USING (month)
    GROUP BY ALL
)
