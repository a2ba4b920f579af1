WITH org_area_bridge AS (
    SELECT org_code, area, count(*) OVER (PARTITION BY org_code) AS divisor
    FROM (SELECT *, unnest(range(links)) FROM ({{org_area_link_weights}}))
)
SELECT * FROM ({{quarterly_area_panel given org_area_bridge}})
