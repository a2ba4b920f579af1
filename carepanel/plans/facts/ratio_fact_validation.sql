SELECT fact_id, count(*) AS copies, reasons
FROM (
    SELECT fact_id, [reason FOR reason IN [
        CASE WHEN coalesce(org, '') = '' THEN 'no_org' END,
        CASE WHEN coalesce(year, 0) NOT BETWEEN 1000 AND 9999 THEN 'bad_year' END,
        CASE WHEN frequency = 'monthly' AND coalesce(month, 0) NOT BETWEEN 1 AND 12
               OR frequency = 'quarterly' AND coalesce(quarter, 0) NOT BETWEEN 1 AND 4 THEN 'bad_period' END,
        CASE WHEN numerator + denominator IS NULL THEN 'missing_measure' END,
        CASE WHEN least(numerator, denominator) < 0 THEN 'negative_measure' END,
        CASE WHEN denominator = 0 THEN 'zero_denominator' END
    ] IF reason IS NOT NULL] AS reasons
    FROM ratio_facts
)
WHERE len(reasons) > 0
GROUP BY ALL
