-- uses: org_directory
WITH RECURSIVE links AS (
    SELECT org_code AS code, unnest(successors) AS successor FROM org_directory
), reached (org_code, code, hops) USING KEY (org_code, code) AS (
    SELECT org_code, org_code, 0 FROM org_directory
    UNION ALL
    SELECT DISTINCT org_code, successor, hops + 1
    FROM reached JOIN links USING (code)
    WHERE NOT EXISTS (FROM recurring.reached AS seen WHERE seen.org_code = reached.org_code AND seen.code = successor)
)
SELECT org_code, code AS final_code, hops
FROM org_directory LEFT JOIN (FROM reached ANTI JOIN links USING (code)) USING (org_code)
