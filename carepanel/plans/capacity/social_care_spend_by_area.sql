-- uses: social_care_spend_annual, utla_weighted_bridge
WITH weights AS (
    SELECT year AS weight_year, council AS org, area,
           CASE WHEN count(population) OVER units = count(*) OVER units
                THEN population / nullif(sum(population) OVER units, 0) END AS weight
    FROM utla_weighted_bridge
    WINDOW units AS (PARTITION BY year, council)
), spend AS (
    SELECT *, least(greatest(year, (SELECT min(weight_year) FROM weights)), (SELECT max(weight_year) FROM weights))
                  AS weight_year
    FROM social_care_spend_annual
    WHERE year IS NOT NULL
)
SELECT *, numerator / nullif(denominator, 0) AS value
FROM (
    SELECT year, area AS org,
           CASE WHEN count(numerator * weight) = count(*) THEN sum(numerator * weight) END AS numerator,
           CASE WHEN count(denominator * weight) = count(*) THEN sum(denominator * weight) END AS denominator
    FROM spend JOIN weights USING (weight_year, org)
    GROUP BY year, area
)
