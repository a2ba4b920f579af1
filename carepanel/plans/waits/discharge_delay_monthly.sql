-- uses: discharge_delay_daily
SELECT *, numerator / nullif(denominator, 0) AS value, 'monthly' AS frequency
FROM (
    SELECT year(date)::INT AS year, month(date)::INT AS month, org, org_name,
           'Average daily proportion of patients who no longer meet the criteria to reside that remain in hospital'
               AS metric,
           CASE WHEN count(numerator) = count(*) THEN avg(numerator) END AS numerator,
           CASE WHEN count(denominator) = count(*) THEN avg(denominator) END AS denominator
    FROM discharge_delay_daily
    GROUP BY 1, 2, 3, 4
)
