-- uses: bed_availability_tidy, absence_monthly_tidy, referral_waits_tidy, discharge_delay_monthly
-- uses: cancer_waits_monthly, emergency_waits_monthly, social_care_spend_annual, age_band_shares
WITH facts AS (
    SELECT 'bed_availability_tidy' AS source, 'quarterly' AS frequency, * FROM bed_availability_tidy
    UNION ALL BY NAME SELECT 'absence_monthly_tidy' AS source, * FROM absence_monthly_tidy
    UNION ALL BY NAME SELECT 'referral_waits_tidy' AS source, 'monthly' AS frequency, * FROM referral_waits_tidy
    UNION ALL BY NAME SELECT 'discharge_delay_monthly' AS source, * FROM discharge_delay_monthly
    UNION ALL BY NAME SELECT 'cancer_waits_monthly' AS source, * FROM cancer_waits_monthly
    UNION ALL BY NAME SELECT 'emergency_waits_monthly' AS source, 'monthly' AS frequency, * FROM emergency_waits_monthly
    UNION ALL BY NAME SELECT 'social_care_spend_annual' AS source, * FROM social_care_spend_annual
    UNION ALL BY NAME SELECT 'age_band_shares' AS source, * FROM age_band_shares
)
SELECT source, frequency, year, count(*) AS facts, count(DISTINCT org) AS orgs, count(DISTINCT metric) AS metrics,
       coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator
FROM facts
GROUP BY ALL
