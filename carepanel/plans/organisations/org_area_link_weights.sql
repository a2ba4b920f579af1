-- uses: org_area_bridge
WITH areas AS (
    SELECT area FROM org_area_bridge WHERE method = 'self'
), holders AS (
    SELECT org_code, unnest(if(len(successors) > 0, successors, [org_code])) AS holder
    FROM (SELECT DISTINCT org_code FROM org_area_bridge) LEFT JOIN org_directory USING (org_code)
), paths AS (
    SELECT org_code, parent,
           CASE WHEN org_code IN (FROM areas) THEN org_code WHEN parent IN (FROM areas) THEN parent END AS area
    FROM holders
    LEFT JOIN (SELECT org_code AS holder, unnest(active_parents) AS parent FROM org_directory) USING (holder)
), links AS (
    SELECT DISTINCT * FROM paths QUALIFY area IS NOT NULL OR count(area) OVER (PARTITION BY org_code) != 1
), counted AS (
    SELECT org_code, coalesce(links.area, located.area) AS area, count(*)::INT AS links
    FROM links LEFT JOIN org_area_by_postcode AS located USING (org_code)
    GROUP BY 1, 2
)
SELECT *, links / sum(links) OVER (PARTITION BY org_code) AS share FROM counted
