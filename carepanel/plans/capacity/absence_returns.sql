-- uses: calendar_months
-- Both vintages of the absence return as facts, with the vintage of each.
WITH returns AS (
    SELECT 'history' AS vintage, try_cast(regexp_extract(date_text, '^\d{4}') AS INT) AS year, month,
           org_type, org_code, org_name, fte_days_sick, fte_days_available, sa_rate
    FROM absence_history LEFT JOIN calendar_months ON ends_with(lower(date_text), '-' || lower(abbreviation))
    UNION ALL
    SELECT 'monthly', try_cast(regexp_extract(date_text, '\d{4}$') AS INT),
           try_cast(regexp_extract(date_text, '(?s)(\d\d).{5}$', 1) AS INT),
           org_type, org_code, org_name, fte_days_lost, fte_days_available, sickness_absence_rate_percent
    FROM absence_monthly
)
SELECT vintage, year, month, 'ESR absence (' || coalesce(lower(org_type), 'NA') || ' organisation type)' AS metric,
       org_code AS org, org_name, fte_days_sick AS numerator, fte_days_available AS denominator, sa_rate AS value,
       'monthly' AS frequency
FROM returns
