-- uses: org_directory, commissioner_area_list
WITH RECURSIVE links AS (
    SELECT org_code AS code, unnest(if(len(successors) > 0, successors, active_parents)) AS onward FROM org_directory
), reached (org_code, code, hops) USING KEY (org_code, code) AS (
    SELECT org_code, org_code, 0 FROM org_directory
    UNION ALL
    SELECT DISTINCT org_code, onward, hops + 1
    FROM reached JOIN links USING (code)
    WHERE NOT EXISTS (FROM recurring.reached AS seen WHERE seen.org_code = reached.org_code AND seen.code = onward)
), nearest AS (
    SELECT * FROM reached
    WHERE code IN (SELECT icb_code FROM commissioner_area_list)
    QUALIFY hops = min(hops) OVER (PARTITION BY org_code)
)
SELECT org_code, code AS area, hops FROM org_directory LEFT JOIN nearest USING (org_code)
