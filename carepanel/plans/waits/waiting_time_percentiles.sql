-- uses: monthly_pathways, org_area_bridge
WITH weeks AS (
    SELECT year, month, area, pathway_type, week, sum(greatest(counts[week + 1], 0) / coalesce(divisor, 1)) AS n
    FROM monthly_pathways LEFT JOIN org_area_bridge ON org_code = org, range(105) AS bands (week)
    GROUP BY ALL
), running AS (
    SELECT *, sum(n) OVER (PARTITION BY year, month, area, pathway_type ORDER BY week) AS reached,
           nullif(sum(n) OVER (PARTITION BY year, month, area, pathway_type), 0) AS size
    FROM weeks
)
SELECT year, month, area AS org, pathway_type, sum(n) AS pathways,
       sum(if(week >= 18, n, 0)) / max(size) AS over_18_weeks, sum(if(week >= 52, n, 0)) / max(size) AS over_52_weeks,
       arg_min(if(week = 104, 104, week + (0.5 * size - reached + n) / n), week)
           FILTER (reached >= (0.5 - 1e-12) * size) AS median_weeks,
       arg_min(if(week = 104, 104, week + (0.92 * size - reached + n) / n), week)
           FILTER (reached >= (0.92 - 1e-12) * size) AS p92_weeks
FROM running
GROUP BY ALL
