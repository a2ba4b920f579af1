-- uses: latest_responses
WITH observations AS (
    SELECT entry ->> '$.dimensions[0].option_id' AS unit, (entry ->> 'observation')::BIGINT AS people
    FROM (SELECT unnest(json_extract(document, '$.observations[*]')) AS entry
          FROM latest_responses WHERE kind = 'census')
)
SELECT unit, 2021 AS year, CASE WHEN count(people) = count(*) THEN sum(people)::BIGINT END AS population
FROM observations
WHERE unit LIKE 'E%'
GROUP BY unit
