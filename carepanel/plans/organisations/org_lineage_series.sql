-- uses: org_directory, absence_monthly_tidy
WITH RECURSIVE links AS (
    SELECT org_code AS code, unnest(successors) AS neighbour FROM org_directory
), both_ways AS (
    FROM links UNION SELECT neighbour, code FROM links
), reached (org, code) AS (
    SELECT code, code FROM both_ways
    UNION
    SELECT org, neighbour FROM reached JOIN both_ways USING (code)
), lineages AS (
    SELECT org, min(code) AS smallest, count(*) AS size FROM reached GROUP BY org
)
SELECT coalesce(smallest, org) AS lineage, year, coalesce(size, 1) AS members, count(DISTINCT org) AS reporting,
       coalesce(sum(numerator), 0) AS numerator, coalesce(sum(denominator), 0) AS denominator,
       coalesce(sum(numerator), 0) / nullif(sum(denominator), 0) AS value
FROM absence_monthly_tidy LEFT JOIN lineages USING (org)
WHERE org IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2, 3
