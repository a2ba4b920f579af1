-- uses: org_directory, commissioner_area_list, org_area_by_postcode
WITH areas AS (
    SELECT DISTINCT icb_code AS area FROM commissioner_area_list WHERE icb_code IS NOT NULL
), others AS (
    SELECT * FROM org_directory WHERE org_code NOT IN (SELECT area FROM areas)
), by_parent AS (
    SELECT DISTINCT org_code, area
    FROM (SELECT org_code, unnest(if(len(successors) = 0, [org_code], successors)) AS holder FROM others)
    JOIN (SELECT org_code AS holder, unnest(active_parents) AS area FROM org_directory) USING (holder)
    JOIN areas USING (area)
)
SELECT *, (count(*) OVER (PARTITION BY org_code))::INT AS divisor
FROM (
    SELECT area AS org_code, area, 'self' AS method FROM areas
    UNION ALL
    SELECT org_code, area, 'parent' FROM by_parent
    UNION ALL
    SELECT org_code, area, if(area IS NULL, 'none', 'postcode')
    FROM org_area_by_postcode SEMI JOIN others USING (org_code) ANTI JOIN by_parent USING (org_code)
)
