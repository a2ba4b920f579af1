-- uses: bed_availability_tidy, absence_monthly_tidy, workforce_monthly_tidy, monthly_pathways
WITH measured AS (
    SELECT folder AS source, org, year, 3 * quarter AS months_in, denominator AS measure
    FROM bed_availability_tidy JOIN landed_files USING (file_id)
    UNION ALL SELECT 'absence', org, year, month - 1, denominator FROM absence_monthly_tidy WHERE month BETWEEN 1 AND 12
    UNION ALL SELECT 'workforce', org, year, month - 1, fte FROM workforce_monthly_tidy
    UNION ALL SELECT 'pathways', org, year, month - 1, total FROM monthly_pathways
), reports AS (
    SELECT DISTINCT source, org, (make_date(year, 1, 1) + to_months(months_in))::DATE AS period
    FROM measured
    WHERE org IS NOT NULL AND measure IS NOT NULL AND months_in IS NOT NULL AND year BETWEEN 1900 AND 2099
), spans AS (
    SELECT source, org, period AS last_report, lead(period) OVER (PARTITION BY source, org ORDER BY period) AS next_report
    FROM reports
)
SELECT source, org, last_report, next_report, count(*)::INT AS missed
FROM spans JOIN (SELECT DISTINCT source, period FROM reports) USING (source)
WHERE period > last_report AND (period < next_report OR next_report IS NULL)
GROUP BY ALL
