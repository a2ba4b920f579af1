-- uses: org_directory
WITH reported AS (
    SELECT org_code FROM absence_history
    UNION ALL SELECT org_code FROM absence_monthly
    UNION ALL SELECT provider_org_code FROM pathway_bands
    UNION ALL SELECT org FROM ratio_facts WHERE org_type = 'provider'
), succeeding AS (
    SELECT unnest(successors) AS org_code FROM org_directory
)
SELECT code AS org_code, if(code IN (SELECT org_code FROM org_directory), 'unreadable', 'no_record') AS reason,
       (SELECT count(*) FROM reported WHERE reported.org_code = code) AS reported_rows,
       (SELECT count(*) FROM succeeding WHERE succeeding.org_code = code) AS predecessors
FROM (FROM reported UNION FROM succeeding EXCEPT SELECT org_code FROM org_directory WHERE readable) AS needed (code)
WHERE code IS NOT NULL
