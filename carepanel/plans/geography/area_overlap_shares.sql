-- uses: stp_weighted_bridge
WITH units AS (
    SELECT *, CASE WHEN count(population) OVER former = count(*) OVER former
                   THEN sum(population) OVER former END AS whole
    FROM stp_weighted_bridge
    WHERE year IS NOT NULL AND old_area IS NOT NULL
    WINDOW former AS (PARTITION BY year, old_area)
)
SELECT year, old_area, area, count(*) AS units,
       CASE WHEN count(population) = count(*) THEN sum(population) END AS population,
       sum(population / nullif(whole, 0)) AS share
FROM units
GROUP BY year, old_area, area
