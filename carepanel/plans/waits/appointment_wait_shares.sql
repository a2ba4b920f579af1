-- uses: calendar_months
-- Reads the saved monthly summaries as the table appointment_waits.
WITH planning_area_facts AS (
    SELECT 2000 + month_file[5:6]::INT AS year, month, NULL::INT AS quarter, area_code AS org, wait_band AS metric,
           'monthly' AS frequency, appointments::DOUBLE AS numerator, NULL::DOUBLE AS denominator, NULL::DOUBLE AS value
    FROM appointment_waits LEFT JOIN calendar_months ON abbreviation = month_file[:3]
), bands AS (
    SELECT year, month, org, metric AS wait_band,
           CASE WHEN count(numerator) = count(*) THEN sum(numerator) END AS appointments
    FROM ({{facts_moved_by_era}})
    GROUP BY ALL
)
SELECT *, appointments / nullif(sum(appointments) OVER (PARTITION BY year, month, org), 0) AS share FROM bands
