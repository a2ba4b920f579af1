-- uses: org_area_bridge
WITH facts AS (
    SELECT metric, year, org, coalesce(denominator, 0) AS total,
           (SELECT count(area) FROM org_area_bridge WHERE org_code = org) AS areas
    FROM ratio_facts
    WHERE org_type = 'provider'
)
SELECT metric, year, sum(total) AS source_total,
       sum(if(areas > 0, total, 0)) AS placed_total, sum(if(areas = 0, total, 0)) AS unplaced_total,
       sum(total * areas) AS undivided_total,
       count(DISTINCT org) FILTER (areas = 0) AS unplaced_orgs, count(DISTINCT org) FILTER (areas > 1) AS shared_orgs
FROM facts
GROUP BY ALL
