-- uses: org_area_link_weights
SELECT *, numerator / nullif(denominator, 0) AS value
FROM (
    SELECT frequency, year, month, quarter, area AS org, metric,
           coalesce(sum(numerator * coalesce(share, 1)), 0) AS numerator,
           coalesce(sum(denominator * coalesce(share, 1)), 0) AS denominator
    FROM ratio_facts LEFT JOIN org_area_link_weights ON org_code = org
    WHERE org_type = 'provider'
    GROUP BY 1, 2, 3, 4, 5, 6
)
