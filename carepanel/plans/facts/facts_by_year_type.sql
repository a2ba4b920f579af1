-- Every monthly and quarterly fact once under its financial year and once under its calendar year.
SELECT frequency AS published_as, 'annual financial' AS frequency, org, org_name, metric, numerator, denominator,
       CASE WHEN if(ratio_facts.frequency = 'monthly', month IN (1, 2, 3), quarter = 1)
            THEN year - 1 ELSE year END AS year
FROM ratio_facts
UNION ALL
SELECT frequency, 'annual calendar', org, org_name, metric, numerator, denominator, year FROM ratio_facts
