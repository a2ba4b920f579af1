-- uses: area_code_lookup, area_overlap_shares
-- Moves the rows of planning_area_facts, which the surrounding statement defines.
WITH facts AS (
    SELECT *, CASE
        WHEN org LIKE 'Q%' THEN 'kept'
        WHEN org LIKE 'E%' AND year IS NOT NULL THEN
            if(year >= 2022 OR org NOT IN (SELECT old_area FROM area_overlap_shares), 'recoded', 'apportioned')
        END AS method,
        if(year < 2017, (SELECT min(year) FROM area_overlap_shares), year) AS weight_year
    FROM planning_area_facts
), apportioned AS (
    SELECT facts.year, month, quarter, area AS org, metric, frequency,
           CASE WHEN count(numerator * share) = count(*) THEN sum(numerator * share) END AS numerator,
           CASE WHEN count(denominator * share) = count(*) THEN sum(denominator * share) END AS denominator
    FROM facts JOIN area_overlap_shares AS shares ON old_area = facts.org AND shares.year = weight_year
    WHERE method = 'apportioned'
    GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT year, month, quarter, coalesce(health_code, org) AS org, metric, frequency, numerator, denominator, value, method
FROM facts LEFT JOIN area_code_lookup ON stat_code = org AND method = 'recoded'
WHERE method IN ('kept', 'recoded')
UNION ALL
SELECT *, numerator / nullif(denominator, 0), 'apportioned' FROM apportioned
