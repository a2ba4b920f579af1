-- uses: calendar_months
-- The pathway rows that cover all treatment functions and name their month.
SELECT 2000 + try_cast(monthyr[4:] AS INT) AS year, month, provider_org_code AS org, pathway_type, total,
       list_value(*COLUMNS('^gt_')) AS counts
FROM pathway_bands JOIN calendar_months ON abbreviation = monthyr[:3]
WHERE treatment_function_name = 'Total' AND regexp_full_match(monthyr[4:], '[0-9]{2}')
