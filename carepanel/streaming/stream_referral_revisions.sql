-- uses: referral_file_selection, referral_waits_tidy
SELECT *, numerator / nullif(denominator, 0) AS value
FROM (
    SELECT publisher, files.year, files.month, admission_type, file_id, count(org) AS orgs,
           coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator
    FROM referral_file_selection AS files LEFT JOIN (FROM referral_waits_tidy WHERE org != '-') USING (file_id)
    WHERE status = 'used'
    GROUP BY ALL
)
