-- uses: latest_responses
SELECT DISTINCT feature ->> '$.properties.CCG21CD' AS stat_code, feature ->> '$.properties.STP21CDH' AS health_code
FROM (SELECT unnest(json_extract(document, '$.features[*]')) AS feature FROM latest_responses WHERE kind = 'ccg_codes')
WHERE stat_code IS NOT NULL AND health_code IS NOT NULL
