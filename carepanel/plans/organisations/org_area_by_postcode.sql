-- uses: org_directory
WITH live AS (
    SELECT *, upper(replace(postcode, ' ', '')) AS compared FROM postcodes
), wanted AS (
    SELECT org_code, nullif(upper(replace(postcode, ' ', '')), '') AS own FROM org_directory
), candidates AS (
    SELECT org_code, if(compared = own, 'exact', 'prefix') AS match_type, postcode, lsoa_code
    FROM wanted JOIN live ON compared = own OR (length(own) > 1 AND starts_with(compared, own[:-2]))
    QUALIFY row_number() OVER (PARTITION BY org_code ORDER BY compared != own, compared, postcode) = 1
)
SELECT org_code, coalesce(match_type, 'none') AS match_type, postcode AS matched_postcode, lsoa_code AS unit,
       icb22cdh AS area
FROM wanted
LEFT JOIN candidates USING (org_code)
LEFT JOIN unit_areas ON lsoa11cd = lsoa_code
