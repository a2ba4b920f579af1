-- uses: page_links, calendar_months
WITH links AS (
    SELECT *, EXISTS (SELECT 1 FROM calendar_months WHERE contains(href, lower(name))) AS names_month FROM page_links
), fetches AS (
    SELECT url, first(body ORDER BY fetched_at DESC, response_id DESC) AS body FROM web_responses GROUP BY url
)
SELECT DISTINCT publisher, split_part(kind, '_', 1) AS source, target AS url,
       if(fetches.url IS NULL, 'never_fetched', 'empty') AS reason
FROM links LEFT JOIN fetches ON fetches.url = target
WHERE body IS NULL AND CASE kind
    WHEN 'referrals_index' THEN starts_with(target, page_url)
        AND regexp_matches(target, '\d{4}-\d{2}') AND NOT regexp_matches(target, '2011-12|2012-13')
    WHEN 'workforce_index' THEN names_month
    WHEN 'absence_index' THEN names_month AND NOT regexp_matches(href, '201[4-9]|202[01]|january-2022|february-2022')
    WHEN 'patients_index' THEN regexp_matches(target, '-\d{4}[^/]*$')
        AND regexp_matches(target, '(?i)(january|april|july|october)[^/]*$')
    END
